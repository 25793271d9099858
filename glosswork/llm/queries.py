"""Jobs over a folder of corpus tables; each takes (spark, tables_dir) and returns a DataFrame.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id,
url and html; ``labels`` has doc_id, quality and toxic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glosswork.llm import (mixing, packing, pii, quality, repeats, simhash, toxicity, url_rules, whitening,
                           window_packing)
from glosswork.sources.tables import read_table

#: Site rules of the crawl; a rule covers subdomains and every path below it.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 words: where each part of each document goes."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by SimHash of three-word shingles within two bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its URL: by site rule, else by spam patterns."""
    rules = tuple(url_rules.prefix_rule(*r) for r in SITE_RULES) + url_rules.SPAM_RULES
    judged = url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)
    pattern = F.when(~F.col("by_prefix"), F.col("rule")).alias("pattern_rule")
    return judged.select("page_id", "host", "path", F.when(F.col("by_prefix"), F.col("rule")).alias("rule"), "verdict", pattern)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each text, the rules it fails, and whether it is kept."""
    ledger = quality.quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.fails("base").alias("base_failed"), (~quality.fails("v1")).alias("kept"), "failed")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of half as much again as the corpus takes from each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each text that lie in a run of 20 words seen earlier, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), digest=True)
    return found.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def listed(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each text: counts of the basic kinds, a digest of them, and all spans."""
    found = pii.personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k.name}'))").cast("long").alias(f"n_{k.name}") for k in pii.BASE_KINDS]
    base = F.filter("spans", lambda s: s["rank"] < len(pii.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def held_out(key: Column) -> Column:
    """A third of the documents, chosen by id, whose labels are never learnt."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each text, learnt from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    net = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.toxicity_scores(docs, net)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         toxicity.is_toxic(F.col("score")).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of each embedding, a row for each.

    Embeddings are first rounded to 64ths and moved by a million, as whole
    numbers, so sums are exact. ``deviation`` is the exact squared distance from the
    mean, times n squared; null if it exceeds 64 bits.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    rows = rows.where(whitening.usable("embedding")).select("vec_id", whole.alias("x"))
    model = whitening.fit(rows, "x")
    found = whitening.whiten(rows, model, "x")
    n, sums, explained, error = (model.n, model.sums, model.explained, model.identity_error) if model else (0, [], [], 0.0)
    apart = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, s: x * n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    each = F.arrays_zip("whitened", F.lit(explained).cast("array<double>").alias("explained"))
    return (found.select("vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), F.posexplode(each))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
                    F.lit(error).alias("identity_error")))


def token_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of 4,096 tokens: where each piece of each document goes, and a checksum of its ids."""
    pieces = window_packing.pack_windows(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
