"""Alerts for busy pickup zones that fall silent, kept current as trip files land.

A batch changes only the days it has pickups on and the day after each, whose
alerts look 24 hours back. Those days of those zones are worked out anew from
the stored pickup counts, so a late trip can add, change or withdraw an alert.
No task holds more than two days of one zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.time import TimeLike, epoch_micros, from_epoch_micros, in_period
from fareline.plans import defaults as D
from fareline.session import job_dir
from fareline.streaming.sinks import KeyedTable, batch_rows, write_own_batch
from fareline.streaming.sources import trip_stream

PICKUP = "tpep_pickup_datetime"
HOUR = 3_600_000_000
DAY = 24 * HOUR
#: Days of pickup counts that share a folder.
SPAN = 60

SILENT_ZONE_ALERTS_SQL = """
WITH p AS (
    SELECT PULocationID, tpep_pickup_datetime AS t FROM trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
), n AS (
    SELECT PULocationID, t, count(*) AS n FROM p WHERE PULocationID IS NOT NULL GROUP BY ALL
), w AS (
    SELECT PULocationID, t,
        sum(n) OVER (PARTITION BY PULocationID ORDER BY t
                     RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS recent,
        lead(t) OVER (PARTITION BY PULocationID ORDER BY t) AS following
    FROM n
)
SELECT PULocationID, t AS Last_Pickup, t + INTERVAL 6 HOURS AS Alert_At,
    CAST(recent AS BIGINT) AS Pickups_Before, following AS Next_Pickup
FROM w
WHERE recent >= 10 AND (following IS NULL OR following > t + INTERVAL 6 HOURS)
    AND t + INTERVAL 6 HOURS <= (SELECT max(t) FROM p)
"""


def _longs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


class SilentZones:
    """Pickup counts under ``path/pickups`` and, from them, the silences of each zone's days under ``path/days``.

    Times are wall-clock microseconds. A silence is a pickup with at least ``busy``
    pickups in the 24 hours up to it and none in the ``silence_hours`` after it.
    """

    PICKUPS = _longs("zone", "at", "n", "day", "span")
    DAYS = _longs("zone", "day", "first", "last").add("silences", T.ArrayType(_longs("at", "before", "next")))

    def __init__(self, path: str, start: TimeLike, end: TimeLike, busy: int, silence_hours: float):
        self.path = path.rstrip("/")
        self.start, self.end, self.busy = start, end, busy
        self.silence = int(silence_hours * HOUR)
        self.days = KeyedTable(f"{self.path}/days", ["zone", "day"], self.DAYS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, pickups = batch.sparkSession, f"{self.path}/pickups"
        new = batch.where(in_period(PICKUP, self.start, self.end)).groupBy(
            F.col("PULocationID").alias("zone"), epoch_micros(PICKUP).alias("at")
        )
        new = new.agg(F.count("*").alias("n")).withColumn("day", F.floor(F.col("at") / DAY))
        new = new.withColumn("span", F.floor(F.col("day") / SPAN))
        write_own_batch(new.hint("rebalance", "span"), pickups, batch_id, ["span"])

        own = spark.read.schema(self.PICKUPS).parquet(f"{pickups}/batch_id={batch_id}")
        both_days = F.explode(F.array("day", F.col("day") + 1))
        touched = own.select(F.col("zone").alias("t_zone"), both_days.alias("t_day")).distinct()
        days = [r.day for r in own.select("day").distinct().collect()]
        stored = batch_rows(spark, pickups, self.PICKUPS, before=batch_id + 1)
        read = sorted({d + k for d in days for k in (-1, 0, 1)})
        stored = stored.where(F.col("span").isin(sorted({d // SPAN for d in read})) & F.col("day").isin(read))
        near = stored.select("zone", "at", "n", both_days.alias("day"))
        same = F.col("zone").eqNullSafe(F.col("t_zone")) & (F.col("day") == F.col("t_day"))
        self.days.write_batch(self._silences(near.join(touched, same, "left_semi")), batch_id)

    def _silences(self, near: DataFrame) -> DataFrame:
        """One row per zone and day with pickups, from the pickups of that day and the one before."""
        times = Window.partitionBy("zone", "day").orderBy("at")
        counted = near.groupBy("zone", "day", "at").agg(F.sum("n").alias("n"))
        counted = counted.select(
            "zone", "day", "at",
            F.sum("n").over(times.rangeBetween(1 - DAY, 0)).alias("before"),
            F.lead("at").over(times).alias("next"),
        ).where(F.floor(F.col("at") / DAY) == F.col("day"))
        silent = (F.col("before") >= self.busy) & (F.col("next").isNull() | (F.col("next") > F.col("at") + self.silence))
        return counted.groupBy("zone", "day").agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.collect_list(F.when(silent, F.struct("at", "before", "next"))).alias("silences"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The alerts over all batches so far; an alert is due once any zone has a pickup that late."""
        days = self.days.read(spark)
        reached = days.select(F.max("last")).scalar()
        following = F.lead("first").over(Window.partitionBy("zone").orderBy("day"))
        silences = days.where(F.col("zone").isNotNull()).select("zone", following.alias("following"), "silences")
        alert_at, next_pickup = F.col("s.at") + self.silence, F.coalesce("s.next", "following")
        return (
            silences.select("zone", "following", F.explode("silences").alias("s"))
            .where((next_pickup.isNull() | (next_pickup > alert_at)) & (alert_at <= reached))
            .select(
                F.col("zone").alias("PULocationID"),
                from_epoch_micros(F.col("s.at")).alias("Last_Pickup"),
                from_epoch_micros(alert_at).alias("Alert_At"),
                F.col("s.before").alias("Pickups_Before"),
                from_epoch_micros(next_pickup).alias("Next_Pickup"),
            )
        )


def start_silent_zone_alerts(spark: SparkSession, landing_dir: str, table: SilentZones, checkpoint: str,
                             pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` current with the trip files that land."""
    writer = trip_stream(spark, landing_dir, pattern, max_files_per_trigger).writeStream.foreachBatch(table.write_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def streaming_silent_zone_alerts(spark: SparkSession, landing_dir: str, output: str | None = None,
                                 start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, busy: int = 10,
                                 silence_hours: float = 6, pattern: str = "trips*.parquet",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """When each busy zone fell silent and when it woke up again, over every landed file.

    ``output`` belongs to one set of parameters: a restart goes on from what it holds.
    """
    output = output or job_dir(spark, f"stream-silent-zones-{start}-{end}-{busy}-{silence_hours}", landing_dir)
    table = SilentZones(f"{output}/table", start, end, busy, silence_hours)
    start_silent_zone_alerts(spark, landing_dir, table, f"{output}/checkpoint", pattern,
                             max_files_per_trigger).awaitTermination()
    return table.read(spark)
