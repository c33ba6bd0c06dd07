"""Models over trips, trained and evaluated with Spark MLlib.

* ``demand_profile_clusters``  -- k-means on each pickup zone's 24-hour demand shape.
* ``tip_given_classifier``     -- logistic regression: will a card-paid trip be tipped?
* ``fare_prediction_model``    -- linear regression of the amount charged, from what is
  known at pickup (time, zones, expected distance).
* ``trip_duration_model``      -- linear regression of ride minutes.
* ``zone_hour_demand_forecast`` -- seasonal forecast of next week's pickups per zone and
  hour: the mean of the same weekday-hour over the trailing weeks.
* ``demand_forecast_backtest`` -- how far that forecast missed over past weeks, per zone.

Features are built with Spark expressions and MLlib transformers (one-hot
codes for hours, weekdays and zones, assembled into sparse vectors), so
training is a distributed optimisation over partitions. Rides are split into
training and held-out rows by a hash of the ride ID, so the split is stable
across runs and partitionings, and the models return their held-out predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike, add_seconds, as_datetime, minutes_between
from fareline.operators.lookups import lookup
from fareline.operators.periods import in_range
from fareline.plans import defaults as D
from fareline.session import checkpoint_root

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Share of trips held out for evaluation.
HOLDOUT_SHARE = 0.2


def _ride_features(rides: DataFrame, zones: DataFrame, seed: int) -> DataFrame:
    """Rides with what is known at pickup, and ``held_out`` by a seeded hash of the ride ID.
    A ride without a quoted distance counts as 0 miles with a flag of its own."""
    named = lookup(rides, zones, "PULocationID", "LocationID", {"Borough": "f_borough"}, "left")
    return named.select(
        *rides.columns,
        "f_borough",
        F.hour(PICKUP).cast("string").alias("f_hour"),
        F.dayofweek(PICKUP).cast("string").alias("f_weekday"),
        F.col("PULocationID").cast("string").alias("f_pickup"),
        F.col("DOLocationID").cast("string").alias("f_dropoff"),
        F.coalesce("quoted_distance", F.lit(0.0)).alias("f_distance"),
        F.col("quoted_distance").isNull().cast("double").alias("f_no_quote"),
        (F.pmod(F.xxhash64(F.lit(seed), "ride_id"), F.lit(1000)) < int(HOLDOUT_SHARE * 1000)).alias("held_out"),
    )


CODES = ["f_hour", "f_weekday", "f_pickup", "f_dropoff", "f_borough"]


def _predict_held_out(rows: DataFrame, usable: Column, estimator, numbers: list[str]) -> DataFrame:
    """Fit on the usable rows that are not held out; every held-out row with its ``linear`` score.

    The score is written out as one expression over the row's columns, so the
    result's plan holds the fitted numbers and no model. There is one weight for
    each code seen in training, so their number is bounded by the zones; an
    unseen code adds nothing.
    """
    stages = [
        StringIndexer(inputCols=CODES, outputCols=[f"i_{c}" for c in CODES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"i_{c}" for c in CODES], outputCols=[f"v_{c}" for c in CODES]),
        VectorAssembler(inputCols=[f"v_{c}" for c in CODES] + numbers, outputCol="features"),
        estimator,
    ]
    fitted = Pipeline(stages=stages).fit(rows.where(~F.col("held_out") & usable)).stages
    weights = [float(w) for w in fitted[-1].coefficients]
    score = F.lit(float(fitted[-1].intercept))
    for code, labels in zip(CODES, fitted[0].labelsArray, strict=True):
        own, weights = weights[: len(labels)], weights[len(labels) :]
        if own:
            known = F.create_map(*[F.lit(x) for pair in zip(labels, own, strict=True) for x in pair])
            score += F.coalesce(known[F.col(code)], F.lit(0.0))
    for number, weight in zip(numbers, weights, strict=True):
        score += F.col(number) * F.lit(weight)
    return rows.where("held_out").withColumn("linear", score)


def tip_given_classifier(
    rides: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, seed: int = 7
) -> DataFrame:
    """For every held-out card-paid app ride, the chance that it carries a tip, by
    logistic regression on hour, weekday, zones, borough, quoted distance and fare."""
    cards = in_range(rides, start, end).where("payment_type = 1")
    rows = _ride_features(cards, zones, seed).withColumns({
        "label": (F.coalesce("tip_amount", F.lit(0.0)) > 0).cast("double"),
        "f_fare": F.coalesce("fare_amount", F.lit(0.0)),
    })
    model = LogisticRegression(maxIter=50, regParam=0.01)
    scored = _predict_held_out(rows, F.lit(True), model, ["f_distance", "f_no_quote", "f_fare"])
    return scored.select(
        "ride_id", (F.col("label") == 1).alias("Tipped"), (1 / (1 + F.exp(-F.col("linear")))).alias("Tip_Probability")
    )


def fare_prediction_model(
    rides: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, seed: int = 7,
    max_training_amount: float = 500.0,
) -> DataFrame:
    """For every held-out app ride, the amount charged as predicted before the start
    from hour, weekday, zones and quoted distance. Refunds and amounts above
    ``max_training_amount`` are left out of training, never of the predictions."""
    rows = _ride_features(in_range(rides, start, end), zones, seed)
    usable = (F.col("total_amount") > 0) & (F.col("total_amount") <= max_training_amount)
    model = LinearRegression(labelCol="total_amount", regParam=0.01, maxIter=50)
    scored = _predict_held_out(rows, usable, model, ["f_distance", "f_no_quote"])
    return scored.select("ride_id", "total_amount", F.col("linear").alias("Predicted_Amount"))


def trip_duration_model(
    rides: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, seed: int = 7,
    max_training_minutes: float = 180.0,
) -> DataFrame:
    """For every held-out app ride, its minutes as predicted from hour, weekday, zones
    and quoted distance. Rides that end before they start or take longer than
    ``max_training_minutes`` are left out of training, never of the predictions."""
    rows = _ride_features(in_range(rides, start, end), zones, seed).withColumn("Minutes", minutes_between(PICKUP, DROPOFF))
    usable = (F.col("Minutes") > 0) & (F.col("Minutes") <= max_training_minutes)
    model = LinearRegression(labelCol="Minutes", regParam=0.01, maxIter=50)
    scored = _predict_held_out(rows, usable, model, ["f_distance", "f_no_quote"])
    return scored.select("ride_id", "Minutes", F.col("linear").alias("Predicted_Minutes"))


def demand_profile_clusters(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 6, seed: int = 7
) -> DataFrame:
    """K-means over each pickup zone's demand shape: the share of its pickups in
    each hour of the day (24 values summing to 1), so busy and quiet zones with
    the same daily rhythm cluster together. Returns each zone's cluster, its
    trips, its peak hour and its distance to the cluster centre."""
    counts = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID")
        .agg(
            F.count("*").alias("Trips"),
            *[F.count_if(F.hour(PICKUP) == h).alias(f"h{h}") for h in range(24)],
        )
    )
    checkpoint_root(trips.sparkSession)
    shares = counts.select(
        "PULocationID", "Trips", *[(F.col(f"h{h}") / F.col("Trips")).alias(f"s{h}") for h in range(24)]
    ).checkpoint()
    assembled = VectorAssembler(inputCols=[f"s{h}" for h in range(24)], outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Cluster", maxIter=50).fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    clustered = model.transform(assembled)
    centre = F.array(*[F.lit(x) for x in [0.0] * 24])
    for idx, c in enumerate(centers):
        centre = F.when(F.col("Cluster") == idx, F.array(*[F.lit(x) for x in c])).otherwise(centre)
    distance = F.sqrt(sum((F.col(f"s{h}") - centre[h]) ** 2 for h in range(24)))
    hourly = [F.col(f"s{h}") for h in range(24)]
    peak = F.array_position(F.array(*hourly), F.greatest(*hourly)) - 1
    return clustered.select(
        "PULocationID", "Trips", "Cluster", peak.cast("int").alias("Peak_Hour"), distance.alias("Distance_To_Centre")
    )


def zone_hour_demand_forecast(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, weeks: int = 4
) -> DataFrame:
    """Forecast pickups per zone for every hour of the week after the history.

    History is the ``weeks`` full weeks before the last pickup hour in range;
    the forecast for a zone and an hour of the coming week is the mean count of
    that zone in the same weekday and hour over those weeks, hours without
    pickups counting as 0. Every zone with a pickup in range has all 168 hours.
    """
    rows = in_range(trips, start, end).where(F.col("PULocationID").isNotNull())
    last = rows.agg(F.substring(F.max(PICKUP).cast("string"), 1, 13)).first()[0]
    # Monday 00:00 is hour 0 of the week. The history ends with the last pickup's hour.
    end_hour = dt.datetime.strptime(last or "2000-01-01 00", "%Y-%m-%d %H") + dt.timedelta(hours=1)
    first_slot = end_hour.weekday() * 24 + end_hour.hour
    horizon = F.lit(str(end_hour)).cast("timestamp_ntz")
    history_start = F.lit(str(end_hour - dt.timedelta(weeks=weeks))).cast("timestamp_ntz")
    history = rows.where((F.col(PICKUP) >= history_start) & (F.col(PICKUP) < horizon))
    slot = F.pmod((F.weekday(PICKUP) * 24 + F.hour(PICKUP)).cast("long") - F.lit(first_slot), F.lit(168))
    counts = history.groupBy("PULocationID", slot.alias("slot")).agg(F.count("*").alias("n"))
    slots = F.explode(F.sequence(F.lit(0), F.lit(167)).cast("array<bigint>")).alias("slot")
    # Every zone's hours with no pickups, added up with the counted ones.
    hours = rows.select("PULocationID").distinct().select("PULocationID", slots, F.lit(0).cast("long").alias("n"))
    summed = counts.unionByName(hours).groupBy("PULocationID", "slot").agg(F.sum("n").alias("n"))
    return summed.select(
        "PULocationID",
        add_seconds(horizon, F.col("slot") * F.lit(3600)).alias("Hour_Start"),
        (F.col("n") / F.lit(float(weeks))).alias("Forecast_Trips"),
    )


def demand_forecast_backtest(
    trips: DataFrame, end: TimeLike = "2022-07-01", weeks: int = 12, history_weeks: int = 4
) -> DataFrame:
    """How far the weekly demand forecast missed per zone over the ``weeks`` 7-day
    stretches up to ``end``, a midnight.

    Each week is forecast from the ``history_weeks`` weeks before it alone: the
    mean of the zone's pickups in the same weekday and hour. Trips are counted
    per zone, week and hour first; each count then adds to its own week's
    pickups and to the forecasts of the following weeks. Hours with neither
    pickups nor a forecast count as an error of 0.
    """
    last = as_datetime(end)
    if last.time() != dt.time():
        raise ValueError("end must be a midnight")
    first = last - dt.timedelta(weeks=weeks)
    day = F.datediff(F.to_date(PICKUP), F.lit(first.date()))
    week = F.floor(day / F.lit(7)).cast("int")
    slot = F.pmod(day, F.lit(7)) * 24 + F.hour(PICKUP)
    counts = (
        in_range(trips, first - dt.timedelta(weeks=history_weeks), last)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", week.alias("week"), slot.alias("slot"))
        .agg(F.count("*").alias("n"))
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(history_weeks))).alias("lag")
    hours = (
        counts.select("PULocationID", "week", "slot", "n", lags)
        .withColumn("week", F.col("week") + F.col("lag"))
        .where(F.col("week").between(0, weeks - 1))
        .groupBy("PULocationID", "week", "slot")
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("n")).otherwise(0)).alias("pickups"),
            (F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)) / F.lit(float(history_weeks))).alias("forecast"),
        )
    )
    return hours.groupBy("PULocationID").agg(
        F.sum("pickups").alias("Pickups"),
        F.sum("forecast").alias("Forecast"),
        (F.sum(F.abs(F.col("forecast") - F.col("pickups"))) / F.lit(168.0 * weeks)).alias("Mean_Absolute_Error"),
    )


DEMAND_FORECAST_BACKTEST_SQL = """
WITH hourly AS (
  SELECT PULocationID AS z, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM trips
  WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime < TIMESTAMP '2022-07-01'
    AND tpep_pickup_datetime >= TIMESTAMP '2022-07-01' - INTERVAL 112 DAY
  GROUP BY 1, 2
), grid AS (
  SELECT z, h FROM (SELECT DISTINCT z FROM hourly),
    (SELECT unnest(generate_series(TIMESTAMP '2022-07-01' - INTERVAL 84 DAY,
                                   TIMESTAMP '2022-07-01' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h)
), scored AS (
  SELECT g.z, coalesce(a.n, 0) AS n,
    (coalesce(w1.n, 0) + coalesce(w2.n, 0) + coalesce(w3.n, 0) + coalesce(w4.n, 0)) / 4.0 AS f
  FROM grid g
  LEFT JOIN hourly a ON a.z = g.z AND a.h = g.h
  LEFT JOIN hourly w1 ON w1.z = g.z AND w1.h = g.h - INTERVAL 7 DAY
  LEFT JOIN hourly w2 ON w2.z = g.z AND w2.h = g.h - INTERVAL 14 DAY
  LEFT JOIN hourly w3 ON w3.z = g.z AND w3.h = g.h - INTERVAL 21 DAY
  LEFT JOIN hourly w4 ON w4.z = g.z AND w4.h = g.h - INTERVAL 28 DAY
)
SELECT z AS PULocationID, CAST(sum(n) AS BIGINT) AS Pickups, CAST(sum(f) AS DOUBLE) AS Forecast,
  CAST(avg(abs(f - n)) AS DOUBLE) AS Mean_Absolute_Error
FROM scored GROUP BY 1
"""
