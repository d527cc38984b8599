"""Feed parsing, batching, merging and restart laws on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from bookpulse.operators import feed as feed_ops
from bookpulse.plans import feed as feed_plans
from bookpulse.sources import batches, jsonl, parquet

T0 = dt.datetime(2024, 1, 1)

# Made-up feed lines: clean, padded, blank, truncated, single-quoted, junk,
# an array, an object followed by another, and mistyped fields.
LINES = [
    '{"asin":"A","reviewerID":"u1","star_rating":5.0,"votes":[1,2]}',
    '  {"asin":"B"}\t ',
    "",
    "   ",
    '{"asin":"C",',
    "{'asin': 'D'}",
    "junk",
    "[1,2]",
    '{"asin":"E"} {"asin":"F"}',
    '{"asin":"G","star_rating":"5","style":"x","unixReviewTime":1700000000}',
    '{"asin":"H","star_rating":4,"style":{"Format:":" Paperback"},"image":["u"]}',
]


def _lines(spark, texts):
    rows = [(i + 1, f"incoming/f{i % 2}.jsonl.gz", i + 1, T0 + dt.timedelta(minutes=i), t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id long, file_name string, line_no int, received_at timestamp, line string")


def test_scan_accepts_only_single_objects(spark):
    lines = _lines(spark, LINES)
    recs = {r["asin"]: r for r in jsonl.jsonl_scan(lines).collect()}
    assert set(recs) == {"A", "B", "G", "H"}
    assert recs["A"]["votes"] == [1, 2] and recs["A"]["star_rating"] == 5.0
    assert recs["G"]["star_rating"] is None and recs["G"]["style"] is None
    assert recs["G"]["unixReviewTime"] == 1700000000
    assert recs["H"]["style"] == {"Format:": " Paperback"} and recs["H"]["star_rating"] == 4.0
    rejected = {r["line"] for r in jsonl.rejected_lines(lines).collect()}
    assert rejected == {'{"asin":"C",', "{'asin': 'D'}", "junk", "[1,2]",
                        '{"asin":"E"} {"asin":"F"}'}


def test_values_of_another_type_leave_string_columns_null(spark):
    # Made-up records with numbers, objects and nulls where text belongs.
    lines = _lines(spark, ['{"asin":5,"summary":"s"}', '{"asin":"A","summary":{"k":1,"k":2}}',
                           '{"asin":"5","summary":null,"reviewText":"\\u00e9\\n"}'])
    got = [(r["asin"], r["summary"], r["reviewText"]) for r in jsonl.jsonl_scan(lines).orderBy("line_id").collect()]
    assert got == [(None, "s", None), ("A", None, None), ("5", None, "é\n")]


def test_inference_takes_odd_keys(spark, tmp_path):
    # Made-up records: a dotted key, an empty object, line breaks between tokens.
    lines = _lines(spark, ['{"a.b":1,"e":{}}', '{"a.b":2,\r"c":\n"x"}', '{"c":"y","e":{}}'])
    jsonl.write_json_text(jsonl.accepted_text(lines), str(tmp_path / "j"))
    out = jsonl.jsonl_infer(spark, str(tmp_path / "j"))
    assert out.dtypes == [("a.b", "bigint"), ("c", "string"), ("e", "string")]
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, None, "{}"), (2, "x", None), (None, "y", "{}")]
    union = str(tmp_path / "union")
    for copies in (1, 2):
        parquet.parquet_append(out, union)
        assert parquet.parquet_scan(spark, union).count() == 3 * copies


def test_drift_counts_repeated_keys(spark):
    # Made-up records that repeat a key, at the top and inside an object.
    lines = _lines(spark, ['{"a":1,"a":"x","b":2.0}', '{"a":1,"a":2,"b":null}', '{"a":[1],"b":{"k":1,"k":2}}'])
    accepted = jsonl.accepted_text(lines.withColumn("file_name", F.lit("f")), keep=("file_name",))
    got = {(r["key"], r["json_type"]): r["records"] for r in feed_ops.feed_schema_drift(accepted).collect()}
    assert got == {("a", "integer"): 2, ("a", "string"): 1, ("a", "array"): 1,
                   ("b", "number"): 1, ("b", "null"): 1, ("b", "object"): 1}


def test_numbered_batches_are_full_except_last(spark):
    n = 2503
    df = spark.range(n).select(F.col("id").alias("line_id"),
                               (F.lit(T0).cast("timestamp") + F.make_interval(secs=(F.col("id") * 7) % 1000))
                               .alias("received_at"))
    numbered = batches.number_batches(df, max_rows=1000)
    counts = dict((r["batch_id"], r["c"]) for r in numbered.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("c")).collect())
    assert counts == {1: 1000, 2: 1000, 3: 503}
    ordered = [r["line_id"] for r in numbered.orderBy("received_at", "line_id").collect()]
    by_batch = [r["line_id"] for r in numbered.orderBy("batch_id", "received_at", "line_id").collect()]
    assert ordered == by_batch


def test_merge_latest_is_order_free(spark):
    # Made-up review versions of two keys, one with an edited re-send.
    recs = [
        ("A", "u1", 100, 5.0, "first", "x", T0, 1),
        ("A", "u1", 100, 2.0, "Edited: second", "y", T0 + dt.timedelta(days=1), 2),
        ("A", "u1", 100, 2.0, "Edited: second", "y", T0 + dt.timedelta(days=1), 3),
        ("B", "u2", 200, 4.0, "only", "z", T0, 4),
        (None, "u3", 300, 1.0, "no key", "w", T0, 5),
    ]
    schema = ("asin string, reviewerID string, unixReviewTime long, star_rating double, "
              "summary string, reviewText string, received_at timestamp, line_id long")
    df = spark.createDataFrame(recs, schema)
    whole = {tuple(r) for r in feed_ops.merge_latest(None, df).collect()}
    shuffled = recs[:]
    random.Random(1).shuffle(shuffled)
    first = feed_ops.merge_latest(None, spark.createDataFrame(shuffled[:2], schema))
    merged = feed_ops.merge_latest(first, spark.createDataFrame(shuffled[2:], schema))
    assert {tuple(r) for r in merged.collect()} == whole
    got = {r["asin"]: r for r in feed_ops.merge_latest(None, df).collect()}
    assert got["A"]["line_id"] == 3 and got["A"]["versions"] == 3 and None not in got
    assert feed_ops.null_key_records(df).count() == 1


def test_resume_replaces_partial_batch_and_skips_landed(spark):
    base = tempfile.mkdtemp(prefix="feed-")
    df = spark.range(300).select(F.col("id").alias("line_id"),
                                 (F.floor(F.col("id") / 100) + 1).cast("int").alias("batch_id"))
    for c in feed_plans.BATCH_COLUMNS[2:]:
        df = df.withColumn(c, F.lit(None).cast(batches.BATCH_SCHEMA[c].dataType))
    batches.write_batches(df.select(*feed_plans.BATCH_COLUMNS), f"{base}/batches")
    union, log = f"{base}/union", f"{base}/log"
    first = batches.batch_range_scan(spark, f"{base}/batches", 1, 1).select(*feed_plans.BATCH_COLUMNS)
    parquet.partitions_overwrite(first.filter(F.col("line_id") < 40), union, ["batch_id"])
    out = feed_plans.resume_batch_append(spark, f"{base}/batches", union, log, 1, 3)
    assert out.count() == 300 and out.select("line_id").distinct().count() == 300
    again = feed_plans.resume_batch_append(spark, f"{base}/batches", union, log, 1, 3)
    assert again.count() == 300


def test_batch_append_widens_drifting_types(spark, tmp_path):
    text = [
        ('{"a": 1}', 1), ('{"a": 2.5}', 2), ('{"a": 3, "b": "x"}', 3), ('{"a": "z"}', 3),
    ]
    df = spark.createDataFrame(text, "value string, batch_id int")
    jsonl.write_json_text(df, str(tmp_path / "j"), partition_by=("batch_id",))
    out = jsonl.jsonl_infer(spark, str(tmp_path / "j"))
    assert dict(out.dtypes)["a"] == "string" and dict(out.dtypes)["b"] == "string"
    assert sorted(r["a"] for r in out.collect()) == ["1", "2.5", "3", "z"]


def test_arrival_lag_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        day = T0 + dt.timedelta(days=int(i % 3), seconds=int(rng.integers(0, 80000)))
        rows.append((i, day, int(day.replace(tzinfo=dt.timezone.utc).timestamp()) - int(rng.integers(-50, 10 ** 6))))
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp, unixReviewTime long")
    got = {r["arrival_day"]: r for r in feed_ops.feed_arrival_lag(df).collect()}
    for d in range(3):
        lags = [(r[1].replace(tzinfo=dt.timezone.utc).timestamp() - r[2]) for r in rows if r[0] % 3 == d]
        g = got[(T0 + dt.timedelta(days=d)).date()]
        assert g["records"] == len(lags)
        assert abs(g["p50_lag_seconds"] - float(np.quantile(lags, 0.5))) < 1e-6
        assert abs(g["p95_lag_seconds"] - float(np.quantile(lags, 0.95))) < 1e-6


def test_union_widened_unites_drifting_batches(spark):
    from bookpulse.sources.union import union_widened
    a = spark.createDataFrame([(1,)], "a bigint")
    b = spark.createDataFrame([(2.5,)], "a double")
    c = spark.createDataFrame([(3, "x")], "a bigint, b string")
    d = spark.createDataFrame([("z", (1,))], "a string, s struct<k:bigint>")
    out = union_widened([a, b, c])
    assert out.dtypes == [("a", "double"), ("b", "string")]
    assert sorted(r["a"] for r in out.collect()) == [1.0, 2.5, 3.0]
    mixed = union_widened([c, d])
    assert dict(mixed.dtypes)["a"] == "string" and dict(mixed.dtypes)["s"] == "struct<k:bigint>"
    assert sorted(r["a"] for r in mixed.collect()) == ["3", "z"]


def write_gzip(path, lines):
    import gzip
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_gzip_files_to_batches_keep_positions(spark, tmp_path):
    """File names with odd characters, an empty file, and records that span batches."""
    feed = tmp_path / "in coming"
    names = ["b/one.jsonl.gz", "a/tw+o %20é.jsonl.gz", "B.jsonl.gz", "empty.jsonl.gz"]
    for n, name in enumerate(names[:3]):
        write_gzip(feed / name, [line for i in range(5) for line in (f'{{"asin": "{n}-{i}"}}', " ", "junk \r")])
    write_gzip(feed / names[3], [])
    results = []
    for n, slots in enumerate((1, 3)):
        spark.conf.set("spark.sql.files.openCostInBytes", "4194304" if slots == 1 else "1")
        spark.conf.set("spark.sql.files.minPartitionNum", str(slots))
        out = feed_plans.batch_feed_files(spark, str(feed), str(tmp_path / f"batches{n}"), str(tmp_path / f"bad{n}"), 4)
        results.append(sorted((r["batch_id"], r["file_name"], r["line_no"], r["asin"]) for r in out.collect()))
        bad = spark.read.parquet(str(tmp_path / f"bad{n}")).collect()
        assert sorted((r["file_name"], r["line_no"], r["line"]) for r in bad) == sorted(
            (name, 3 * i, "junk \r") for name in names[:3] for i in range(1, 6))
    for key in ("spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"):
        spark.conf.unset(key)
    order = sorted((name, 3 * i + 1, f"{n}-{i}") for n, name in enumerate(names[:3]) for i in range(5))
    expected = [(1 + k // 4, *row) for k, row in enumerate(order)]
    assert results == [sorted(expected)] * 2


def test_lists_and_maps_of_text_follow_their_types(spark):
    lines = [
        (1, '{"image": [1, 2], "style": {"a": 1}}'), (2, '{"image": ["x", null], "style": {"a": "b", "c": null}}'),
        (3, '{"image": ["x", 1], "style": {"a": "b", "c": {}}}'), (4, '{"image": [], "style": {}}'),
        (5, '{"image": "x", "style": ["a"]}'), (6, '{"image": null}'),
    ]
    got = jsonl.jsonl_scan(spark.createDataFrame(lines, "line_id long, line string"))
    assert {r["line_id"]: (r["image"], r["style"]) for r in got.collect()} == {
        1: (None, None), 2: (["x", None], {"a": "b", "c": None}), 3: (None, None), 4: ([], {}), 5: (None, None),
        6: (None, None)}


def test_scan_parses_each_line_once(spark):
    plan = jsonl.jsonl_scan(spark.createDataFrame([(1, "{}")], "line_id long, line string"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_json") == 2 and text.count("asin:variant") <= 1


def test_keys_that_differ_only_in_case(spark, tmp_path):
    lines = [(1, T0, '{"a": 1, "A": "x", "s": {"k": 1, "K": 2}}'), (2, T0, '{"a": 2.5}')]
    df = spark.createDataFrame(lines, "line_id long, received_at timestamp, line string")
    for times in (1, 2):
        out = feed_plans.append_feed_lines(df, str(tmp_path / "table"))
        assert out.columns == ["batch_id", "A", "a", "s"]
        assert sorted((r[1] or "", r[2]) for r in out.collect()) == sorted([("", 2.5), ("x", 1.0)] * times)


def test_appends_of_other_types_widen_the_table(spark, tmp_path):
    table = str(tmp_path / "table")
    for line in ('{"a": 1}', '{"a": "z", "b": true}', '{"a": 3}'):
        out = feed_plans.append_feed_lines(
            spark.createDataFrame([(1, T0, line)], "line_id long, received_at timestamp, line string"), table)
    assert sorted((r["a"], r["b"]) for r in out.collect() if r["b"] is None) == [("1", None), ("3", None)]
    assert out.count() == 3


def test_latest_ratings_equal_the_merge_without_its_texts(spark, sf001):
    records = feed_plans.feed_records(spark, sf001, keep=("line_id", "received_at"))
    ratings = feed_plans.latest_feed_reviews(spark, sf001)
    merged = feed_ops.merge_latest(None, records).select(*feed_ops.UPSERT_KEY, "star_rating")
    assert ratings.count() == merged.count() and ratings.exceptAll(merged).isEmpty()
    assert "reviewText" not in ratings._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
