"""Request parsing, alignment and scoring against a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime
import json
import math
import os
import tempfile

import pytest

from changecast.config import FEATURES
from changecast.operators import scoring as score_ops
from changecast.plans import scoring
from changecast.sources.models import SavedModel, forget_models, load_model, save_model
from compare import duck


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def brute_force_items(base_dir):
    """One (request_id, received_at, item_index) → (features, threshold, is_batch) per item of each valid request."""
    out = {}
    for rid, received, body in duck(base_dir, "SELECT request_id, received_at, body FROM score_requests").itertuples(index=False):
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        if isinstance(doc.get("features"), dict):
            items, batch = [doc], False
        elif isinstance(doc.get("items"), list) and all(isinstance(i, dict) and isinstance(i.get("features"), dict)
                                                         for i in doc["items"]):
            items, batch = doc["items"], True
        else:
            continue
        if any(_number(v) is None for i in items for v in i["features"].values()):
            continue
        if any(i.get("threshold") is not None and _number(i["threshold"]) is None for i in items):
            continue
        stamp = received.to_pydatetime().replace(tzinfo=None)
        for n, item in enumerate(items):
            key = (rid, stamp, n)
            out.setdefault(key, []).append((sorted((k, _number(v)) for k, v in item["features"].items()),
                                            _number(item.get("threshold")), batch))
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_parse_matches_plain_json_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = brute_force_items(base)
    got = {}
    for r in scoring.parse_score_requests(spark, base).collect():
        stamp = r.received_at.replace(tzinfo=None)
        got.setdefault((r.request_id, stamp, r.item_index), []).append(
            (sorted(r.features.items()), r.threshold, r.is_batch))
    assert sorted(got) == sorted(want)
    for key, rows in want.items():
        assert sorted(map(repr, rows)) == sorted(map(repr, got[key]))


def test_invalid_bodies_are_quarantined_whole(spark):
    # Made-up request bodies covering each rule.
    bodies = [
        ("ok", '{"features": {"churn": 1, "lines_added": "2.5"}, "threshold": 0.3}'),
        ("batch", '{"items": [{"features": {"churn": 1}}, {"features": {}, "threshold": null}]}'),
        ("empty_batch", '{"items": []}'),
        ("bad_value", '{"items": [{"features": {"churn": 1}}, {"features": {"churn": "abc"}}]}'),
        ("null_value", '{"features": {"churn": null}}'),
        ("truncated", '{"features": {"churn"'),
        ("not_object", "null"),
        ("no_features", '{"threshold": 0.4}'),
        ("items_text", '{"items": "x"}'),
        ("empty", ""),
        ("type_suffix", '{"features": {"churn": "1d"}}'),
        ("trailing_text", '{"features": {"churn": 1}} and more'),
        ("two_objects", '{"features": {"churn": 1}}, {"features": {"churn": 1}}'),
    ]
    now = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame([(rid, now, b) for rid, b in bodies], "request_id string, received_at timestamp, body string")
    items, quarantine = score_ops.parse_requests(df)
    assert sorted((r.request_id, r.item_index, r.is_batch) for r in items.collect()) == [
        ("batch", 0, True), ("batch", 1, True), ("ok", 0, False)]
    assert sorted(r.request_id for r in quarantine.collect()) == sorted(
        ["bad_value", "null_value", "truncated", "not_object", "no_features", "items_text", "empty", "type_suffix",
         "trailing_text", "two_objects"])
    aligned = {(r.request_id, r.item_index): r for r in score_ops.align_features(items).collect()}
    ok = aligned[("ok", 0)]
    assert ok.churn == 1.0 and ok.lines_added == 2.5 and ok.n_authors == 0.0 and ok.threshold == 0.3
    assert aligned[("batch", 1)].threshold == 0.5 and ok.n_features == 12


@pytest.fixture(scope="module")
def made_up_model(spark):
    # A made-up logistic model for the test; the values are arbitrary.
    model = SavedModel(path="", kind="logistic", features=list(FEATURES),
                       mean=[0.5 * i for i in range(12)], scale=[1.0 + 0.25 * i for i in range(12)],
                       coef=[(-1) ** i * 0.1 * (i + 1) for i in range(12)], intercept=-0.2)
    path = os.path.join(tempfile.mkdtemp(prefix="changecast-model-"), "model_logistic_none")
    save_model(spark, model, path)
    forget_models()
    return path


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_batch_scores_follow_the_model(spark, request, folder, made_up_model):
    base = request.getfixturevalue(folder)
    model = load_model(spark, made_up_model)
    items = brute_force_items(base)
    out = tempfile.mkdtemp(prefix="changecast-scores-")
    results = scoring.score_requests_batch(spark, base, made_up_model, os.path.join(out, "run")).collect()
    assert len(results) == sum(len(v) for v in items.values())
    for r in results:
        feats, threshold, _ = items[(r.request_id, r.received_at.replace(tzinfo=None), r.item_index)][0]
        values = dict(feats)
        z = model.intercept + sum(w * (values.get(n, 0.0) - m) / s
                                  for n, m, s, w in zip(model.features, model.mean, model.scale, model.coef))
        p = 1.0 / (1.0 + math.exp(-z))
        t = 0.5 if threshold is None else threshold
        assert abs(r.score - p) < 1e-9
        assert r.prediction == int(p >= t) and r.raw_prediction == int(p > 0.5) and r.threshold == t
        assert r.model_path == made_up_model and r.n_features == 12
    counts = spark.read.parquet(os.path.join(out, "run", "request_counts"))
    assert counts.agg({"n_items": "sum"}).first()[0] == len(results)


def test_missing_model_fails(spark, sf_small):
    with pytest.raises(FileNotFoundError):
        scoring.score_requests_batch(spark, sf_small, os.path.join(tempfile.mkdtemp(), "absent"))


def test_stream_scoring_resumes_and_equals_batch(spark, sf_small, made_up_model):
    from changecast.streaming.scoring import run_score_stream
    source = tempfile.mkdtemp(prefix="changecast-requests-")
    requests = spark.read.parquet(os.path.join(sf_small, "score_requests.parquet"))
    requests.repartitionByRange(3, "received_at").write.parquet(os.path.join(source, "score_requests.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="changecast-stream-"), "out")
    run_score_stream(spark, source, made_up_model, out, max_files_per_trigger=1)
    again = run_score_stream(spark, source, made_up_model, out, max_files_per_trigger=1)
    batch = scoring.score_requests_batch(spark, sf_small, made_up_model, os.path.join(out, "batch"))
    keys = ["request_id", "received_at", "item_index", "score", "prediction"]
    assert again.count() == batch.count()
    assert again.select(*keys).exceptAll(batch.select(*keys)).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_arrival_delay_matches_sql(spark, request, folder):
    from compare import assert_same
    base = request.getfixturevalue(folder)
    assert_same(scoring.request_arrival_delay(spark, base), base, scoring.REQUEST_ARRIVAL_DELAY_SQL)


def test_score_quality_by_week(spark, sf_mid):
    arrived = {}
    for (rid, received, n), found in sorted(brute_force_items(sf_mid).items()):
        arrived.setdefault((rid, n), (received, 0.5 if found[0][1] is None else found[0][1]))
    latest = {}
    for row in duck(sf_mid, """
            SELECT request_id, item_index, model_path, score, coalesce(changed::INT, -1) AS changed
            FROM score_outcomes ORDER BY observed_at NULLS FIRST, outcome_id""").itertuples(index=False):
        latest[row.request_id, row.item_index] = row
    groups = {}
    for key, row in latest.items():
        if key in arrived and row.changed >= 0 and row.score == row.score:
            received, threshold = arrived[key]
            week = received.date() - datetime.timedelta(days=received.weekday())
            groups.setdefault((row.model_path, week), []).append((row.score, int(row.changed), row.score >= threshold))
    got = {(r.model_path, r.week_start.date()): r for r in scoring.score_quality_by_week(spark, sf_mid).collect()}
    assert got and got.keys() == groups.keys()
    for key, rows in groups.items():
        r, hits = got[key], sum(y for _, y, p in rows if p)
        pos, neg = [s for s, y, _ in rows if y], [s for s, y, _ in rows if not y]
        assert (r.n_items, r.n_changed) == (len(rows), len(pos))
        assert r.mean_score == pytest.approx(sum(s for s, _, _ in rows) / len(rows))
        assert r.brier == pytest.approx(sum((s - y) ** 2 for s, y, _ in rows) / len(rows))
        assert r.precision == pytest.approx(hits / max(1, sum(p for _, _, p in rows)))
        assert r.recall == pytest.approx(hits / max(1, len(pos)))
        if pos and neg:
            assert r.roc_auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg))
        else:
            assert r.roc_auc is None


def _body_rows(spark, bodies):
    stamp = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(str(i), stamp, body) for i, body in enumerate(bodies)], "request_id string, received_at timestamp, body string")


def test_text_behind_a_body_makes_it_invalid(spark):
    good = '{"features":{"a":1}}'
    items, quarantine = score_ops.parse_requests(_body_rows(spark, [good, good + "],[{}", good + ",0],[1", good + " x", good + "," + good, f" {good}\n"]))
    assert {row.request_id for row in items.collect()} == {"0", "5"} and quarantine.count() == 4


def test_items_are_judged_alone(spark):
    bodies = ['{"items":[{"features":{"a":1}},5,"x",null,{"features":3},{"features":{"a":"2.5"},"threshold":"x"},{"features":{"a":null}},{"features":{}}]}',
              '{"features":{"a":true}}', '{"features":7}', '{"features":{"a":2},"threshold":null}', '{"items":[]}', '{"items":5}', "[]", "", None, "{", '{"a":1}']
    items, quarantine = score_ops.judge_items(_body_rows(spark, bodies))
    found = {(row.request_id, row.item_index): row.error for row in items.collect()}
    no_object, no_number = "not an object with a features object", "a feature value is not a number"
    assert found == {("0", 0): None, **{("0", i): no_object for i in (1, 2, 3, 4)}, ("0", 5): "the threshold is not a number", ("0", 6): no_number,
                     ("0", 7): None, ("1", 0): no_number, ("2", 0): no_object, ("3", 0): None}
    assert {row.request_id for row in quarantine.collect()} == {"5", "6", "7", "8", "9", "10"}


@pytest.mark.parametrize("parse", [score_ops.parse_requests, score_ops.judge_items])
def test_a_body_is_parsed_once(spark, parse):
    items, quarantine = parse(_body_rows(spark, ['{"features":{"a":1}}', "[]"]))
    for rows in (score_ops.align_features(items, ["a", "b"]), quarantine):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("get_json_object(") == 1 and plan.count("StructField(items,") == 1


def _small_model(spark, tmp_path, features):
    n = len(features)
    model = SavedModel(path="", kind="logistic", features=list(features), mean=[0.0] * n, scale=[1.0] * n, coef=[1.0] * n, intercept=0.0)
    return save_model(spark, model, str(tmp_path / "model"))


def test_bad_items_are_reported_or_end_the_run(spark, tmp_path):
    path = _small_model(spark, tmp_path, FEATURES)
    _body_rows(spark, ['{"features":{"churn":2}}', '{"items":[{"features":{"churn":"?"}},{"features":{"churn":0},"threshold":0.7}]}', "no"]).selectExpr(
        "request_id", "'c' client", "received_at sent_at", "received_at", "body").write.parquet(str(tmp_path / "score_requests.parquet"))
    found = {(row.request_id, row.item_index): row for row in scoring.score_requests_by_item(spark, str(tmp_path), path).collect()}
    assert set(found) == {("0", 0), ("1", 0), ("1", 1)}
    assert math.isclose(found["0", 0].score, 1 / (1 + math.exp(-2))) and found["0", 0].prediction == 1 and found["0", 0].ok
    assert (found["1", 0].ok, found["1", 0].score, found["1", 0].threshold, found["1", 0].n_features) == (False, None, None, None)
    assert (found["1", 1].score, found["1", 1].prediction) == (0.5, 0)
    out = str(tmp_path / "failed")
    with pytest.raises(scoring.BadRequestError):
        scoring.score_requests_by_item(spark, str(tmp_path), path, on_error="fail", out_dir=out)
    assert not os.path.exists(out)


def test_features_must_be_those_of_the_saved_model(spark, tmp_path):
    path = _small_model(spark, tmp_path, ["b", "a"])
    given = [{"a": 1.0, "b": 2.0}, {"b": 2.0, "a": 1.0}, {"a": 1.0}, {"a": 1.0, "b": 2.0, "c": 0.0}, {"a": 1.0, "B": 2.0}, {"a": float("nan"), "b": 3.0},
             {"a": float("inf"), "b": 0.0}, {"a": None, "b": 0.0}, {}, None]
    rows = spark.createDataFrame(list(enumerate(given)), "request_id long, features map<string,double>")
    found = [row for row in sorted(scoring.score_named_requests(spark, rows, path).collect())]
    assert [row.ok for row in found] == [True, True, False, False, False, True, False, False, False, False]
    assert [row.n_features for row in found] == [len(features or {}) for features in given]
    assert found[0].score == found[1].score == found[5].score and found[2].score is None and found[2].prediction is None
