"""Running totals over the ledger stream with per-line state in Spark's state store.

Every ledger line contributes to one group of a running total (its order
item, or its company, day and class).  When a newer version of a line
arrives, its old contribution must be taken back and the new one added;
repeated deliveries must count once.  Spark's state store keeps, per line
id, the version that currently counts (``applyInPandasWithState``); each
micro-batch emits only the changes (-old, +new), and the sink folds these
changes into the stored totals.  The work per micro-batch grows with the
batch, not with the ledger: the state lives in the checkpoint (use the
RocksDB state store provider for large ledgers), the totals table has one
row per group.

Python runs once per changed line.  That suits a trickle of lines whose changes
other streams follow; totals over large deliveries are kept by
:mod:`procura.streaming.live_tables` with built-in functions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

from procura.sources import versioned



def _change_rows(value_columns: Sequence[str], measures: Sequence[str]):
    """The per-id state function: emit (-old, +new) when a newer version arrives."""
    negate = set(measures)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        newest = rows.loc[rows["modified_at"].idxmax()]
        out = []
        if state.exists:
            old = state.get
            if newest["modified_at"] <= old[0]:
                return
            old_values = dict(zip(value_columns, old[1:]))
            out.append({c: (-v if c in negate and v is not None else v) for c, v in old_values.items()})
        out.append({c: newest[c] for c in value_columns})
        state.update((newest["modified_at"], *[newest[c] for c in value_columns]))
        yield pd.DataFrame(out, columns=list(value_columns))

    return step


def contribution_changes(
    stream: DataFrame, contribution: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Streaming changes of group contributions, one or two rows per changed line.

    ``contribution(rows)`` maps every ledger row to ``keys`` + decimal
    measures + ``n`` (1 when the row counts, else 0 with zero measures); it
    must not drop rows, so that a line that stops counting is taken back.
    """
    rows = contribution(stream)
    value_columns = [c for c in rows.columns if c not in ("id", "modified_at")]
    measures = [c for c in value_columns if c not in keys]
    out_schema = StructType([f for f in rows.schema.fields if f.name in value_columns])
    state_schema = StructType([rows.schema["modified_at"]] + [f for f in out_schema.fields])
    return rows.groupBy("id").applyInPandasWithState(
        _change_rows(value_columns, measures), out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def fold_changes_step(
    totals_root: str, keys: Sequence[str], totals_schema: StructType
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding a micro-batch of changes to the stored totals.

    Version ``batch_id + 1`` is computed from the totals committed before
    it, so a re-run batch writes the same totals again.
    """

    def step(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        version = batch_id + 1
        measures = [f.name for f in totals_schema.fields if f.name not in keys]
        previous = versioned.read_latest(spark, totals_root, totals_schema, before=version)
        totals = (
            previous.unionByName(changes.select(*totals_schema.fieldNames()))
            .groupBy(*keys)
            .agg(*[F.sum(m).cast(totals_schema[m].dataType).alias(m) for m in measures])
            .where(F.col("n") != 0)
        )
        versioned.write_version(totals, totals_root, version, note=f"batch {batch_id}")

    return step


def schema_of_changes(stream: DataFrame, contribution: Callable[[DataFrame], DataFrame]) -> StructType:
    rows = contribution(stream)
    return StructType([StructField(f.name, f.dataType, True) for f in rows.schema.fields
                       if f.name not in ("id", "modified_at")])
