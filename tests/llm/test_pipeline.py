import os
import random

import pytest

import corpus_pipeline
from sitescope.llm.secrets import redact

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def test_every_stage_takes_effect(spark, tmp_path):
    """Made-up documents: good, shouting, copied, contaminated and one with a made-up password."""
    pick = random.Random(1)
    sentence = lambda n: " ".join(pick.choice("river stone walk under light a to home green old".split()) + pick.choice(["", "s", "ed"]) for _ in range(n)) + "."
    good = [(i, sentence(60)) for i in range(200)]
    item = sentence(20)
    special = [(300, good[0][1] + " end"), (301, sentence(30) + " " + item), (302, sentence(40) + " password = hunter2hunter2 " + sentence(20)), (303, None)]
    poor = [(400 + i, sentence(40).upper().replace(" ", "!! ")) for i in range(100)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in good + special + poor]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i, _ in good + poor], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in packed}
    assert {i for i, _ in good} <= kept and 302 in kept
    assert not kept & {300, 301} and not kept & {i for i, _ in poor}


def tables(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, "doc_id long, text string, _row long, _words string, n_hit long, component string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_empty_tables(spark, tmp_path):
    tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_stages_keep_all_columns_and_a_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    """Columns named like the operators' own, and a stage that fails the first time."""
    rows = [(i, f"text number {i} about {i * i} things", i, f"w{i}", i, None) for i in range(20)]
    tables(spark, tmp_path, rows, [(i, 1, 0) for i in range(20)], [("q", "nothing of this")])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def stage(name, function, fails=False):
        def run(spark, docs, data_dir):
            calls.append(name)
            if fails and calls.count(name) == 1:
                raise RuntimeError("an executor was lost")
            return function(spark, docs, data_dir)

        return name, run

    for name, function in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, function(spark, docs, str(tmp_path)).collect())) == rows, name
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n, f, n == "decontamination") for n, f in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    assert {p.doc_id for p in packed.collect()} == set(range(20))
    assert calls == ["quality", "near_duplicates", "decontamination", "decontamination", "secrets", "packing"]


def test_redact(spark):
    row = spark.sql("select 'é one two three' as text, array(named_struct('start', 2, 'end', 5), named_struct('start', 4, 'end', 9), named_struct('start', 10, 'end', 12)) as spans")
    assert row.select(redact("text", "spans").alias("t")).first().t == "é [secret] [secret]ree"
