"""File sinks keep values exactly: blanks, quotes, commas and newlines."""

from __future__ import annotations

import os

from glosswork.sources.writers import read_csv, write_csv, write_json_by


def test_csv_round_trip_keeps_blanks_and_quotes(spark, scratch_dir):
    rows = [("¿Qué hay? ", "Nombre"), (" a,b ", 'say "hi"'), ("", None), ("línea\nnueva", "x")]
    df = spark.createDataFrame(rows, "gloss string, grammar_categorie string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path, {"grammar_categorie": "grammar-categorie"})
    header = spark.read.text(path).first().value
    assert header == "gloss,grammar-categorie"
    back = read_csv(spark, path, "gloss string, `grammar-categorie` string")
    got = sorted((r[0] or "", r[1] or "") for r in back.collect())
    assert got == sorted((a, b or "") for a, b in rows)


def test_json_by_category_folders(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Comida", "x"), (2, "Comida", "y"), (3, "Arte", None)],
                               "rec_id bigint, categorie string, text string")
    path = os.path.join(scratch_dir, "json")
    write_json_by(df, path, "categorie")
    folders = sorted(f for f in os.listdir(path) if not f.startswith(("_", ".")))
    assert folders == ["categorie=Arte", "categorie=Comida"]
    back = spark.read.json(path)
    assert sorted((r.rec_id, r.categorie) for r in back.collect()) == [(1, "Comida"), (2, "Comida"), (3, "Arte")]


def test_drop_intermediate_removes_only_its_own_tables(spark, scratch_dir):
    from glosswork.session import checkpoint_dir, drop_intermediate, materialize
    keep = os.path.join(checkpoint_dir(spark), "not-ours")
    spark.range(3).write.mode("overwrite").parquet(keep)
    drop_intermediate(spark)
    table = materialize(spark.range(5), "probe")
    assert table.count() == 5
    removed = drop_intermediate(spark)
    assert len(removed) == 1 and not os.path.exists(removed[0])
    assert os.path.exists(keep)


def test_a_hot_category_is_written_by_several_tasks(spark, scratch_dir):
    rows = [(i, "Hot" if i % 10 else f"cold{i % 7}") for i in range(2000)]
    df = spark.createDataFrame(rows, "rec_id bigint, categorie string")
    path = os.path.join(scratch_dir, "hot")
    # At this size adaptive execution would merge all partitions into one;
    # on real data it merges only small ones, so switch merging off here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        write_json_by(df, path, "categorie")
    finally:
        spark.conf.set(key, "true")
    files = [f for f in os.listdir(os.path.join(path, "categorie=Hot")) if f.endswith(".json")]
    assert len(files) >= 2
    assert spark.read.json(path).where("categorie = 'Hot'").count() == 1800
