"""The churn forecast against what happened, and route figures against a plain Python version."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from odoflow.jobs import scoring
from odoflow.operators import forecast
from odoflow.operators.routes import route_accuracy
from odoflow.sources import TableSource
from tests.conftest import data_root

AS_OF = "2025-12-02T00:00:00Z"


def test_forecast_agrees_with_the_month_after(spark, scratch_dir):
    folder = f"{data_root()}/sf0.1"
    scores = scoring.churn_forecast(spark, folder, AS_OF, f"{scratch_dir}/model")
    month = TableSource(spark, folder).trips.where("created_at >= '2025-12-02' AND created_at < '2026-01-01'")
    came_back = month.select("user_id", F.lit(0.0).alias("seen")).distinct()
    judged = scores.join(came_back, "user_id", "left").select("churn_probability", F.coalesce("seen", F.lit(1.0)).alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(judged) > 0.8
    mean, share = judged.agg(F.avg("churn_probability"), F.avg("label")).first()
    assert abs(mean - share) < 0.1
    again = {r.user_id: r.churn_probability for r in scoring.churn_forecast(spark, folder, AS_OF, f"{scratch_dir}/model", train=False).collect()}
    assert again == pytest.approx({r.user_id: r.churn_probability for r in scores.collect()})


def test_later_trips_do_not_influence_the_forecast(spark, sf001):
    trips = TableSource(spark, sf001).trips
    past = TableSource(spark, sf001, overrides={"trips": trips.where("created_at < '2025-12-02'")})
    with_future, without = ({r.user_id: r.churn_probability for r in scoring.churn_forecast(spark, source, AS_OF).collect()}
                            for source in (sf001, past))
    assert with_future == pytest.approx(without, abs=1e-6) and with_future


def test_forecast_works_after_rows_were_counted_in_the_session(spark, sf0001):
    # Made-up trips: each user drives every third day and stops at some time, or never.
    trips = spark.range(40).selectExpr("concat('u', id) AS user_id", "explode(sequence(1 + 7 * id, 400, 3)) AS ago").selectExpr(
        "concat(user_id, '-', ago) AS id", "user_id", "timestamp '2025-12-02 00:00:00' - make_dt_interval(ago) AS created_at")
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    scores = scoring.churn_forecast(spark, TableSource(spark, sf0001, overrides={"trips": trips}), AS_OF).collect()
    assert sorted(r.user_id for r in scores) == sorted(f"u{i}" for i in range(13))
    assert all(0 <= r.churn_probability <= 1 for r in scores)


def test_without_examples_nobody_is_judged(spark, sf0001):
    trips = TableSource(spark, sf0001).trips
    assert forecast.train_churn_model(trips.limit(0), AS_OF) is None
    assert forecast.churn_scores(trips.limit(0), None, AS_OF).count() == 0


def miles(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(h))


def test_route_figures_equal_plain_python(spark):
    # Made-up routes; the last ones hold broken text and unusable points.
    town = [(47.6 + i / 300, -122.3 + (i % 5) / 200) for i in range(12)]
    route = lambda points: json.dumps([{"lat": a, "lng": b} for a, b in points])
    usable = [(town, town), (town[:7], town[4:]), (town[:1], town), ([(0.0, 179.9), (0.0, -179.9)], [(10.0, 0.0), (-80.0, 10.0)])]
    rows = [(f"t{i}", "u", route(a), route(b)) for i, (a, b) in enumerate(usable)]
    rows.append(("skips", "u", '[{"lat": 1, "lng": 2}, {"lat": null, "lng": 2}, {"lng": 2}, {"lat": "x", "lng": 1}, 5, null]', route([(1, 2)])))
    rows += [(f"bad{i}", "u", text, route(town)) for i, text in enumerate([None, "", "[]", "{", "null", '{"lat": 1, "lng": 2}', "[{}]", "7"])]
    found = {r.id: r for r in route_accuracy(
        spark.createDataFrame(rows + rows[:2], "id string, user_id string, actual_route string, planned_route string")).collect()}
    assert sorted(found) == ["skips", "t0", "t1", "t2", "t3"]
    for i, (driven, planned) in enumerate(usable):
        offsets = [min(miles(a, p) for p in planned) for a in driven]
        expected = [len(driven), len(planned), sum(map(miles, driven, driven[1:])), sum(map(miles, planned, planned[1:])),
                    sum(offsets) / len(offsets), max(offsets)]
        assert list(found[f"t{i}"])[2:] == pytest.approx(expected, abs=1e-8)
    assert found["t0"].max_offset_miles == 0.0 and list(found["skips"])[2:] == [1, 1, 0.0, 0.0, 0.0, 0.0]
