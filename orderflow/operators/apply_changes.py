"""Fold a change log into a latest-state table (type 1, no history).

The result equals replaying each key's events in ascending sequence order,
whatever order they arrive in: an UPSERT writes every column it has non-NULL
(its NULLs keep the earlier value), a DELETE removes the row and a later
UPSERT starts from nothing. At equal sequence a DELETE beats UPSERTs.

Every part of the fold is a ``max`` per key, so it is:

* order-insensitive and idempotent -- redeliveries, late events and replays
  of the same micro-batch change nothing;
* combined map-side where it pays -- a key holding a third of all events is
  reduced to one row per task before the shuffle;
* mergeable -- :func:`accumulate_changes` produces per-key accumulators that
  :func:`merge_accumulators` combines with the same ``max``; the streaming
  job keeps these accumulators in the state store and consumers merge the
  emitted updates.

Per key the accumulator holds the greatest DELETE sequence and the greatest
UPSERT that leaves none of the usual columns NULL, whole, with its sequence and
a tie-break hash. Of the other UPSERTs it holds the greatest and, for each column
that they may leave NULL, the greatest non-NULL value with its sequence. So nearly every event is sorted and shuffled as one struct with one
sequence. A value shows only if it is newer than the last DELETE. The tie-break hash orders equal-sequence UPSERTs the same way for
every column, so the result is one consistent replay order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import full_digest, sequence, short_digest
from orderflow.operators.dealing import combine_by_key
from orderflow.sources.tables import CHANGE_COLUMNS

KEY = "order_line_key"
SHORT_KEY = "_key"
# Columns that an UPSERT may leave NULL and that then keep their earlier
# value. All other columns are validated, derived from validated columns or
# part of the key, so every UPSERT carries them.
CARRY_COLUMNS = ["country", "order_status", "event_source", "promo_code", "ingest_batch_id", "ingest_ts"]
# Of these, the ones that most events lack.
OPTIONAL_COLUMNS = ["promo_code"]
# The parts of the sequence, by their names in it.
SEQUENCE_COLUMNS = {"cdc_sequence_ts": "ts", "cdc_sequence_batch_id": "batch"}


def _is_delete() -> Column:
    return F.coalesce(F.col("cdc_operation") == F.lit("DELETE"), F.lit(False))


def _fixed_columns(columns: Sequence[str], key: str, carry: Sequence[str]) -> list[str]:
    return [c for c in columns if c != key and c not in carry]


def _carry_name(c: str) -> str:
    return f"_carry_{c}"


def short_key(key: str = KEY) -> Column:
    """The key in half its bytes if it is a hex digest."""
    return short_digest(key)


def full_key(key: str = SHORT_KEY) -> Column:
    """The key that :func:`short_key` shortened."""
    return full_digest(key)


def _accumulate(
    changes: DataFrame, groups: Sequence[str], key: str, carry: Sequence[str], kept: Sequence[str], tie: Column
) -> DataFrame:
    position = [sequence().alias("seq"), tie.alias("tie")]
    carry = [c for c in carry if c in kept]
    fixed = [F.col(c) for c in _fixed_columns(kept, key, carry) if c not in SEQUENCE_COLUMNS]
    usual = [c for c in carry if c not in OPTIONAL_COLUMNS]
    upsert = ~_is_delete()
    complete = reduce(and_, [F.col(c).isNotNull() for c in usual], F.lit(True))
    return changes.groupBy(*groups).agg(
        F.max(F.when(_is_delete(), sequence())).alias("_del"),
        F.max(F.when(upsert & complete, F.struct(*position, F.struct(*fixed, *usual).alias("row")))).alias("_whole"),
        F.max(F.when(upsert & ~complete, F.struct(*position, F.struct(*fixed).alias("row")))).alias("_ups"),
        *[
            F.max(
                F.when(upsert & F.col(c).isNotNull() & (~complete if c in usual else F.lit(True)), F.struct(*position, F.col(c).alias("v")))
            ).alias(_carry_name(c))
            for c in carry
        ],
    )


def accumulate_changes(
    changes: DataFrame,
    key: str = KEY,
    carry: Sequence[str] = CARRY_COLUMNS,
    columns: Sequence[str] = CHANGE_COLUMNS,
    wins_ties: Column | None = None,
    keep: Sequence[str] | None = None,
    within: Sequence[str] = (),
    finish: Callable[[DataFrame], DataFrame] = lambda acc: acc,
    near: Sequence[str] = (),
) -> DataFrame:
    """Accumulators of a change log, one row per key, or per key and values of
    the columns ``within``. ``finish`` is applied to them while all rows of a key,
    here in :data:`SHORT_KEY`, are in one task. If the key determines the columns
    ``near``, the result can be dealt to tasks by ranges of them. Where ``wins_ties`` is true, an UPSERT comes after
    all others of its sequence. With ``keep``, they hold the values of these
    columns only; all ``columns`` decide between ties."""
    tie = F.xxhash64(*columns)
    if wins_ties is not None:
        tie = F.when(wins_ties, F.lit(2**63 - 1)).otherwise(tie)
    kept = [c for c in columns if c != key and (keep is None or c in keep)]
    # The tie-break hash is taken here, so that columns not kept aren't shuffled for it.
    groups = [*near, *within]
    read = dict.fromkeys([*groups, *kept, *SEQUENCE_COLUMNS, "cdc_operation"])
    rows = changes.select(short_key(key).alias(SHORT_KEY), tie.alias("_tie"), *read)

    def combine(part: DataFrame) -> DataFrame:
        return finish(_accumulate(part, [SHORT_KEY, *groups], key, carry, kept, F.col("_tie")))

    acc = combine_by_key(rows, [*near, SHORT_KEY], combine, in_ranges=bool(near))
    return acc.select(full_key().alias(key), *[c for c in acc.columns[1:] if c not in near])


def merge_accumulators(acc: DataFrame, key: str = KEY) -> DataFrame:
    """Combine accumulator rows of the same key (from several batches)."""
    parts = [c for c in acc.columns if c != key]
    # A key has one row per batch at most, so there is little to combine before the shuffle.
    dealt = acc.select(short_key(key).alias(SHORT_KEY), *parts).repartition(SHORT_KEY)
    merged = dealt.groupBy(SHORT_KEY).agg(*[F.max(c).alias(c) for c in parts])
    return merged.select(full_key().alias(key), *parts)


Part = Callable[[str], Column]


def _after_delete(name: str, part: Part = F.col) -> Column:
    """Whether a part of an accumulator is there and newer than the last DELETE."""
    value = part(name)
    return value.isNotNull() & (part("_del").isNull() | (value["seq"] > part("_del")))


def _newer(a: str, b: str, part: Part = F.col) -> Column:
    """Whether part ``a`` of an accumulator comes after part ``b``, or ``b`` is missing."""
    a, b = part(a), part(b)
    return a.isNotNull() & (b.isNull() | (F.struct(a["seq"], a["tie"]) >= F.struct(b["seq"], b["tie"])))


def is_live(part: Part = F.col) -> Column:
    """On an accumulator row: the last UPSERT is newer than the last DELETE."""
    return _after_delete("_whole", part) | _after_delete("_ups", part)


def _state_columns(whole_last: Column, key: str, carry: Sequence[str], columns: Sequence[str], part: Part = F.col) -> list[Column]:
    """The columns of a live key's row. ``whole_last`` tells whether its last
    UPSERT is the part ``_whole``."""

    def last_upsert(field: Callable[[Column], Column]) -> Column:
        return F.when(whole_last, field(part("_whole"))).otherwise(field(part("_ups")))

    def column(c: str) -> Column:
        if c == key:
            return F.col(key)
        if c in SEQUENCE_COLUMNS:
            return last_upsert(lambda upsert: upsert["seq"][SEQUENCE_COLUMNS[c]]).alias(c)
        if c not in carry:
            return last_upsert(lambda upsert: upsert["row"][c]).alias(c)
        own = _carry_name(c)
        value = F.when(_after_delete(own, part), part(own)["v"])
        if c not in OPTIONAL_COLUMNS:
            whole = F.when(_after_delete("_whole", part), part("_whole")["row"][c])
            value = F.when(_newer("_whole", own, part), whole).otherwise(value)
        return value.alias(c)

    return [column(c) for c in columns]


def finish_state(
    acc: DataFrame,
    key: str = KEY,
    carry: Sequence[str] = CARRY_COLUMNS,
    columns: Sequence[str] = CHANGE_COLUMNS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Live keys only, in change-log layout, followed by ``extra`` columns."""
    live = acc.filter(is_live()).withColumn("_whole_last", _newer("_whole", "_ups"))
    return live.select(*_state_columns(F.col("_whole_last"), key, carry, columns), *extra)


def _with_and_without(acc: DataFrame) -> DataFrame:
    """Per short key, the merged accumulators of all rows as ``whole`` and of
    those that are not ``_left_out`` as ``without``."""
    parts = [c for c in acc.columns if c not in (SHORT_KEY, "_left_out")]
    rest = [F.max(F.when(~F.col("_left_out"), F.col(c))).alias(c) for c in parts]
    return acc.groupBy(SHORT_KEY).agg(
        F.struct(*[F.max(c).alias(c) for c in parts]).alias("whole"), F.struct(*rest).alias("without"), F.max("_left_out").alias("touched")
    )


def _finish_both(acc: DataFrame, key: str, carry: Sequence[str], columns: Sequence[str]) -> DataFrame:
    parts = {side: (lambda c, side=side: F.col(side)[c]) for side in ("whole", "without")}
    acc = acc.select("*", *[_newer("_whole", "_ups", part).alias(f"_{side}_last") for side, part in parts.items()])
    rows = [
        F.when(is_live(part), F.struct(*_state_columns(F.col(f"_{side}_last"), key, carry, columns, part))).alias(side)
        for side, part in parts.items()
    ]
    return acc.select(key, *rows, "touched")


def states_without(
    changes: DataFrame, left_out: Column, key: str = KEY, carry: Sequence[str] = CARRY_COLUMNS, keep: Sequence[str] | None = None
) -> DataFrame:
    """The latest state with and without the rows where ``left_out`` is true.

    One row per key: its row in the state of all changes (``whole``) and in that
    of the others (``without``), each NULL if the key isn't live there, and
    whether any of its changes is left out (``touched``). Both states come from
    one shuffle of the changes."""
    columns = [c for c in changes.columns if keep is None or c in keep]
    carry = [c for c in carry if c in columns]
    marked = changes.withColumn("_left_out", F.coalesce(left_out, F.lit(False)))
    acc = accumulate_changes(marked, key, carry, changes.columns, keep=keep, within=["_left_out"], finish=_with_and_without)
    return _finish_both(acc, key, carry, columns)


def merged_states_without(
    acc: DataFrame, left_out: Column, key: str = KEY, carry: Sequence[str] = CARRY_COLUMNS, columns: Sequence[str] = CHANGE_COLUMNS
) -> DataFrame:
    """The same from accumulator rows, which may be several per key."""
    parts = [c for c in acc.columns if c in ("_del", "_whole", "_ups") or c.startswith(_carry_name(""))]
    dealt = acc.select(short_key(key).alias(SHORT_KEY), left_out.alias("_left_out"), *parts).repartition(SHORT_KEY)
    merged = _with_and_without(dealt)
    return _finish_both(merged.select(full_key().alias(key), *merged.columns[1:]), key, [c for c in carry if c in columns], columns)


def latest_state(
    changes: DataFrame,
    key: str = KEY,
    carry: Sequence[str] = CARRY_COLUMNS,
    keep: Sequence[str] | None = None,
    near: Sequence[str] = (),
) -> DataFrame:
    """Fold a whole change log into the latest state. With ``keep``, only these
    columns are carried through the fold and returned. With ``near``, columns that
    the key determines, the rows come in ranges of these columns."""
    columns = [c for c in changes.columns if keep is None or c in keep]
    carry = [c for c in carry if c in columns]
    return finish_state(accumulate_changes(changes, key, carry, changes.columns, keep=keep, near=near), key, carry, columns)


def latest_state_as_of(changes: DataFrame, instant: str, keep: Sequence[str] | None = None) -> DataFrame:
    """The latest state as it stood at ``instant``: only events sequenced
    before it count, whenever they arrived."""
    return latest_state(changes.filter(F.col("cdc_sequence_ts") < F.to_timestamp(F.lit(instant))), keep=keep)


def state_history(changes: DataFrame, hot_events: int = 10_000) -> DataFrame:
    """Every version of every key with the time it was valid.

    One row per sequence after which the key is live, holding the state right
    after it; ``valid_to_ts`` and ``valid_to_batch_id`` are the key's next
    sequence, NULL on the current version. As accumulators merge with ``max``,
    the state after a sequence is the running ``max`` up to it.

    The events of a key are shuffled once and put in order in one task, unless
    it has more than ``hot_events``. There are few such keys. Their deliveries of
    one sequence are combined before the shuffle, and their days are dealt to
    different tasks."""
    rows = changes.withColumn(SHORT_KEY, short_key())
    counts = rows.groupBy(SHORT_KEY).agg(F.count(F.lit(1)).alias("_events"))
    hot = F.broadcast(counts.filter(F.col("_events") > hot_events).select(SHORT_KEY))
    # Events without a key are one key's, as in the fold.
    is_hot = rows[SHORT_KEY].eqNullSafe(hot[SHORT_KEY])
    states = _states_in_order(rows.join(hot, is_hot, "left_anti")).unionByName(_states_by_day(rows.join(hot, is_hot, "left_semi")))
    states = states.select(full_key().alias(KEY), *states.columns[1:])
    return finish_state(states, extra=["valid_to_ts", "valid_to_batch_id", "is_current"])


def _steps(changes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Accumulators per key and sequence, and the names of their parts."""
    tie = F.xxhash64(*CHANGE_COLUMNS)
    steps = _accumulate(changes, [SHORT_KEY, *SEQUENCE_COLUMNS], KEY, CARRY_COLUMNS, CHANGE_COLUMNS, tie)
    return steps, [c for c in steps.columns if c not in (SHORT_KEY, *SEQUENCE_COLUMNS)]


def _valid_to(following: str) -> list[Column]:
    following = F.col(following)
    return [
        following["cdc_sequence_ts"].alias("valid_to_ts"),
        following["cdc_sequence_batch_id"].alias("valid_to_batch_id"),
        following.isNull().alias("is_current"),
    ]


def _states_in_order(changes: DataFrame) -> DataFrame:
    """The accumulator after each sequence, with all events of a key in one task."""
    steps, parts = _steps(changes.repartition(SHORT_KEY))
    in_order = Window.partitionBy(SHORT_KEY).orderBy(*SEQUENCE_COLUMNS)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead(F.struct(*SEQUENCE_COLUMNS)).over(in_order)
    states = steps.select(SHORT_KEY, *[F.max(c).over(so_far).alias(c) for c in parts], following.alias("_next"))
    return states.select(SHORT_KEY, *parts, *_valid_to("_next"))


def _states_by_day(changes: DataFrame) -> DataFrame:
    """The same for keys with many events. Each day of a key has running maxima
    of its own, and one row per day carries them, and the first sequence of the
    next day, across days."""
    steps, parts = _steps(changes)
    # Sequences without a time come first, as in the fold.
    steps = steps.withColumn("_day", F.coalesce(F.to_date("cdc_sequence_ts"), F.lit("0001-01-01").cast("date")))
    here = F.struct(*SEQUENCE_COLUMNS)

    by_day = Window.partitionBy(SHORT_KEY).orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy(SHORT_KEY, "_day").agg(F.min(here).alias("_first"), *[F.max(c).alias(c) for c in parts])
    carried = days.select(
        F.col(SHORT_KEY).alias("_of_key"),
        F.col("_day").alias("_of_day"),
        F.lead("_first").over(by_day).alias("_next_day"),
        *[F.max(c).over(earlier).alias(f"_earlier{c}") for c in parts],
    )

    in_day = Window.partitionBy(SHORT_KEY, "_day").orderBy(*SEQUENCE_COLUMNS)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        steps.join(carried, F.col(SHORT_KEY).eqNullSafe(F.col("_of_key")) & (F.col("_day") == F.col("_of_day")))
        .withColumn("_next", F.coalesce(F.lead(here).over(in_day), F.col("_next_day")))
        .select(SHORT_KEY, *[F.greatest(F.max(c).over(so_far), F.col(f"_earlier{c}")).alias(c) for c in parts], *_valid_to("_next"))
    )


def merge_into_state(stored: DataFrame, changes: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Apply new change events to a stored latest-state table.

    Each stored row acts as an UPSERT with its own sequence, so an older new
    event cannot override it, NULLs in newer UPSERTs keep stored values and a
    newer DELETE removes the key. A stored row wins over events of its own
    sequence, which it may hold already: merging the same events again changes
    nothing. With ``near``, columns that the key determines, the rows come in ranges
    of these columns."""
    stored_as_upserts = stored.select(
        *[F.lit("UPSERT").alias(c) if c == "cdc_operation" else F.col(c) for c in CHANGE_COLUMNS], F.lit(True).alias("_stored")
    )
    events = changes.select(*CHANGE_COLUMNS, F.lit(False).alias("_stored"))
    return finish_state(accumulate_changes(stored_as_upserts.unionByName(events), wins_ties=F.col("_stored"), near=near))


def key_activity(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: identity columns, last DELETE and UPSERT sequences, event
    counts and whether the key is live. One map-side-combined aggregate."""
    is_del = _is_delete()
    seq = sequence()
    return changes.groupBy(key).agg(
        F.min("invoice_no").alias("invoice_no"),
        F.min("stock_code").alias("stock_code"),
        F.min("customer_id").alias("customer_id"),
        F.max(F.when(is_del, seq)).alias("last_delete"),
        F.max(F.when(~is_del, seq)).alias("last_upsert"),
        F.count_if(is_del).alias("delete_events"),
        F.count_if(~is_del).alias("upsert_events"),
    ).withColumn(
        "live",
        F.col("last_upsert").isNotNull()
        & (F.col("last_delete").isNull() | (F.col("last_upsert") > F.col("last_delete"))),
    )
