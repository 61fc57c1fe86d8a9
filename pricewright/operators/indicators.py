"""Trend indicators and the next-move label over series of any length.

The relative strength index (RSI) is recursive, so no window frame gives it exactly, and running
it series by series would put a long series into one task. The recursion is linear, though: a
stretch of m rows turns an incoming average ``g`` into ``decay ** m * g + b``, where ``b`` depends
on the stretch alone. So the rows are sorted into even ranges, and then

1. every range is checkpointed and reports its two ends, in about a kilobyte;
2. the reports are chained, which tells each range where its first series stands;
3. every range streams through its rows from there, one Arrow batch at a time.

The moving averages and the label come out of the same pass, which spares them a shuffle.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_set,
    expr,
    get,
    greatest,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from pricewright.functions.smoothing import (
    FLAT,
    STANDARD_PERIODS,
    Periods,
    Progress,
    advance,
)
from pricewright.operators.series import RANGE, sort_into_ranges
from pricewright.session import checkpoint

# The columns from which a series can be taken up again at any of its rows.
RESUME_COLUMNS = ("position", "avg_gain", "avg_loss")

_VALUE = "_value"

# A range is checkpointed as whole Arrow batches, which are far quicker to write and read than
# single rows, followed by its report.
_PACKED = pa.schema({"batch": pa.binary(), "report": pa.string()})
_PACKED_COLUMNS = "batch binary, report string"

# What a range needs from its neighbours: the key and progress of the series before it, and the
# key and value of the row after it. Plain tuples, so that executors can unpickle them.
_Border = tuple[str | None, tuple, str | None, float]


def with_indicators(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    periods: Periods = STANDARD_PERIODS,
) -> DataFrame:
    """Add the indicators of ``value``, null while they warm up, and the label ``target``.

    ``target`` is 1 if the next value of the series is strictly higher, else 0, also on its last
    row. The `RESUME_COLUMNS` are added as well.

    Keys must not be null, ``order`` must be unique within a series, and values must be finite.
    If ``rows`` already have the `RESUME_COLUMNS`, a series whose first row holds them is taken up
    from there, and its moving averages are right once a full period of rows has been given.
    """
    ranges = sort_into_ranges(rows, keys, [order]).withColumn(
        _VALUE, col(value).cast("double")
    )
    packed = ranges.mapInArrow(lambda part: _pack(part, keys, periods), _PACKED_COLUMNS)

    # There is one report, and one border, per partition, whatever the size of the data. The
    # reports are taken as the checkpoint is written, and a task that runs twice repeats its own.
    written = Observation()
    packed = checkpoint(packed.observe(written, collect_set("report").alias("reports")))
    reports = [_Report(**json.loads(text)) for text in written.get["reports"]]
    borders = rows.sparkSession.sparkContext.broadcast(_chain(reports, periods))

    kept = [column for column in rows.schema if column.name not in RESUME_COLUMNS]
    added = [*periods.columns, "target", *RESUME_COLUMNS]
    types = {"target": IntegerType(), "position": LongType()}
    schema = StructType(
        kept + [StructField(name, types.get(name, DoubleType())) for name in added]
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _scan(_unpack(batches, keys), borders.value, periods):
            arrays = [batch.rows[column.name] for column in kept]
            arrays += [pa.array(columns[name], from_pandas=True) for name in added]
            yield pa.record_batch(arrays, names=schema.names)

    return packed.mapInArrow(finish, schema)


def indicators_of_array(
    values: Column, periods: Periods = STANDARD_PERIODS
) -> dict[str, Column]:
    """The moving averages and RSI at the last element of an array longer than the warm-up."""
    n = periods.rsi

    def step(averages: Column, index: Column) -> Column:
        change = (get(values, index) - get(values, index - 1)) / n
        kept = when(index > n, periods.decay).otherwise(1.0)
        return struct(
            (averages["gain"] * kept + greatest(change, lit(0.0))).alias("gain"),
            (averages["loss"] * kept + greatest(-change, lit(0.0))).alias("loss"),
        )

    def strength(averages: Column) -> Column:
        total = averages["gain"] + averages["loss"]
        return when(total < FLAT, 0.0).otherwise(averages["gain"] / total * 100)

    def mean_of_last(period: int) -> Column:
        last = F.slice(values, -period, period)
        return aggregate(last, lit(0.0), lambda total, item: total + item) / period

    changes = sequence(lit(1), array_size(values) - 1)
    rsi = aggregate(changes, expr("struct(0D AS gain, 0D AS loss)"), step, strength)
    return {
        **{f"sma_{period}": mean_of_last(period) for period in periods.sma},
        "rsi": rsi,
    }


@dataclass(frozen=True)
class _Batch:
    """Consecutive rows of one range."""

    rows: pa.RecordBatch
    keys: Sequence[str]

    def __len__(self) -> int:
        return self.rows.num_rows

    def __getitem__(self, part: slice) -> "_Batch":
        return replace(self, rows=self.rows[part])

    @property
    def range_id(self) -> int:
        return self.rows[RANGE][0].as_py()

    @property
    def values(self) -> np.ndarray:
        return self.rows[_VALUE].to_numpy()

    def key(self, index: int) -> str:
        return repr([self.rows[name][index].as_py() for name in self.keys])

    def starts(self, key_before: str | None) -> np.ndarray:
        """Mark the rows that start a series, given the key of the row before the batch."""
        starts = np.zeros(len(self), dtype=bool)
        starts[0] = self.key(0) != key_before
        for column in self.rows.select(self.keys).columns:
            starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        return starts

    def origins(self, at: np.ndarray | int) -> np.ndarray:
        """The `RESUME_COLUMNS` of some rows, 0 where they are not given."""
        given = np.zeros((len(self), len(RESUME_COLUMNS)))
        for slot, name in enumerate(RESUME_COLUMNS):
            if name in self.rows.schema.names:
                given[:, slot] = self.rows[name].fill_null(0).to_numpy()
        return given[at]


@dataclass(frozen=True)
class _Report:
    """A range's first row, and its part of its last series.

    How the first values of that part count depends on whether the series is still warming up, so
    they are given as they are, in ``head``. Only the ``folded`` others are summed up.
    """

    range_id: int
    first_key: str
    first_value: float
    last_key: str
    origin: list[float]
    head: list[float]
    folded: int
    recent: list[float]
    averages: list[float]


def _pack(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], periods: Periods
) -> Iterator[pa.RecordBatch]:
    """Turn a range into one row per batch and one for its report."""
    first, key = None, None
    for rows in filter(len, batches):
        with pa.BufferOutputStream() as sink:
            with pa.ipc.new_stream(sink, rows.schema) as stream:
                stream.write_batch(rows)
            yield pa.record_batch([[sink.getvalue().to_pybytes()], [None]], _PACKED)

        batch = _Batch(rows, keys)
        first = first or (batch.range_id, batch.key(0), batch.values[0])
        starts = np.flatnonzero(batch.starts(key))
        if len(starts):
            batch = batch[int(starts[-1]) :]
            key = batch.key(0)
            origin = batch.origins(0)
            head = []
        to_head, to_fold = np.split(batch.values, [periods.rsi + 1 - len(head)])
        if len(to_head):
            head += to_head.tolist()
            rest = Progress(len(head), np.array(head[-periods.warm_up :]))
        if len(to_fold):
            no_starts = np.zeros(len(to_fold), dtype=bool)
            _, rest = advance(
                rest, to_fold, no_starts, np.empty((0, len(origin))), periods
            )
    if first:
        summed_up = (
            rest.count - len(head),
            rest.recent.tolist(),
            rest.averages.tolist(),
        )
        report = _Report(*first, key, origin.tolist(), head, *summed_up)
        yield pa.record_batch([[None], [json.dumps(asdict(report))]], _PACKED)


def _unpack(packed: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[_Batch]:
    for rows in packed:
        for stored in rows["batch"].drop_null():
            yield _Batch(pa.ipc.open_stream(stored.as_py()).read_next_batch(), keys)


def _chain(reports: list[_Report], periods: Periods) -> dict[int, _Border]:
    """Walk through the ranges' reports in order and note what crosses each border."""
    borders, key, progress = {}, None, Progress()
    for report, after in pairwise(
        [*sorted(reports, key=lambda report: report.range_id), None]
    ):
        ahead = (after.first_key, after.first_value) if after else (None, np.nan)
        borders[report.range_id] = (key, astuple(progress), *ahead)

        starts = (np.arange(len(report.head)) == 0) & (report.last_key != key)
        origins = np.array([report.origin])[starts[:1]]
        _, progress = advance(progress, np.array(report.head), starts, origins, periods)
        if report.folded:
            progress = Progress(
                progress.count + report.folded,
                np.append(progress.recent, report.recent[-report.folded :])[
                    -periods.warm_up :
                ],
                progress.averages * periods.decay**report.folded + report.averages,
            )
        key = report.last_key
    return borders


def _scan(
    batches: Iterator[_Batch], borders: Mapping[int, _Border], periods: Periods
) -> Iterator[tuple[_Batch, dict[str, np.ndarray]]]:
    """Yield each batch of a range with its new columns."""
    first = next(batches, None)
    if first is None:
        return
    key, standing, *beyond_range = borders[first.range_id]
    progress = Progress(*standing)
    for batch, after in pairwise(chain([first], batches, [None])):
        values, starts = batch.values, batch.starts(key)
        columns, progress = advance(
            progress, values, starts, batch.origins(starts), periods
        )
        key = batch.key(-1)

        next_key, next_value = (
            (after.key(0), after.values[0]) if after else beyond_range
        )
        ends = np.append(starts[1:], next_key != key)
        columns["target"] = (
            (np.append(values[1:], next_value) > values) & ~ends
        ).astype(np.int32)
        yield batch, columns
