"""Quality scores on invented texts and sites."""

import random

from pyspark.sql import functions as F

from tickerframe.llm.quality import fit_quality_model, score_quality

SCHEMA = "doc_id long, text string, source string, host string, score int"


def test_text_and_sites_both_count(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "the", "bridge"], k=30))
    poor = lambda: " ".join(rng.choices(["***win", "cash$$$", "click!!!", "now>>>"], k=30))
    rows = [(i, good() if i % 4 else poor(), "mixed", "x", 1) for i in range(200)]
    rows += [(1000 + i, poor(), "bad", "x", 1) for i in range(60)] + [(2000 + i, good(), "fine", "x", 1) for i in range(60)]
    rows += [(3000, "plain", "bad", None, 1), (3001, "plain", "fine", None, 1), (3002, None, "fine", None, 1), (None, "", None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = frame.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    model = fit_quality_model(frame, labels)
    got = {r.doc_id: r for r in score_quality(frame, model, F.col("source"), F.concat_ws("/", "source", "host")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].keep == bool(i % 4) for i in range(100, 200)) >= 98
    assert got[3000].score < got[3001].score and got[3000].evidence == got[3001].evidence
    assert not got[3002].keep and not got[None].keep and 0 < got[None].score < 1
    rate = lambda i: got[i].host_rate
    assert rate(1000) < rate(None) < rate(2000)


def test_tables_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_quality_model(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(empty, model, F.col("source"), F.col("host")).collect() == []
