import random
from collections import Counter

from orderflow.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(words, least_letters, least_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= least_letters and n >= least_count}
    rows = {}
    for word, n in counts.items():
        near = [(-counts[other], other) for other in counts if is_near(word, other)]
        form = min(near)[1] if near and -min(near)[0] >= ratio * n else None
        rows[word] = (form, n, len(near), counts.get(form))
    out = []
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.append((word, form, root, *rest))
    return sorted(out)


def made_up_words(letters, least, most, count, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(least, most))) for _ in range(count)]
    return [w for w in words for _ in range(int(draw.paretovariate(0.5)) % 400)]


def test_near_pairs_of_sorted_words():
    for seed in range(40):
        words = sorted(set(made_up_words("abc", 0, 6, 50, seed)))
        found = list(spelling.near_pairs(words))
        assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if is_near(words[i], words[j])]


def test_variants_equal_brute_force(spark):
    cases = [(made_up_words("ab", 1, 5, 60, 1), 1, 1, 2), (made_up_words("abé", 7, 9, 900, 2), 7, 2, 10), (made_up_words("aß\U0001F642", 4, 8, 300, 3), 4, 1, 3)]
    for words, *limits in cases:
        occurrences = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")
        found = spelling.group_variants(occurrences, *limits)
        assert sorted(map(tuple, found.collect())) == brute_variants(words, *limits)
        assert found.filter("form is not null").count() > 5


def test_chains_of_forms_end_at_their_root(spark):
    # Each word is one edit from the next and ten times rarer.
    chain = ["aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaabbb"]
    words = [w for n, w in enumerate(chain) for _ in range(2 * 10**n)]
    found = {r["word"]: r["root"] for r in spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == dict.fromkeys(chain, "aaaaabbb")
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
