"""Record jobs against plain-Python definitions over the odd rows and sf0.01."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from glosswork.plans import records
from plain import clean_line, file_label, has_video, repair_grammar, url_gloss

from compare import diff, rows_of, spark_rows

FOLDERS = ["odd", "sf0.001", "sf0.01"]


def plain_clean(sf_dir: str) -> list[dict]:
    rows = pq.read_table(os.path.join(sf_dir, "sign_records.parquet")).to_pylist()
    out = []
    for r in rows:
        c = clean_line(r)
        if c is not None:
            c["gloss"] = url_gloss(c["href"])
            out.append(c)
    return out


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def check(df, expected: list[dict]):
    got = spark_rows(df)
    want = rows_of(expected, df.columns)
    assert got == want, diff(got, want)


def test_sign_gloss_table(spark, folder):
    check(records.sign_gloss_table(spark, folder), plain_clean(folder))


def test_sign_dictionary_is_sorted_by_bytes_nulls_first(spark, folder):
    got = [r.gloss for r in records.sign_dictionary(spark, folder).collect()]
    values = {c["gloss"] for c in plain_clean(folder)}
    want = ([None] if None in values else []) + sorted(
        (v for v in values if v is not None), key=lambda s: s.encode("utf-8"))
    assert got == want


def plain_videos(folder):
    return [dict(c, grammar_categorie=repair_grammar(c["grammar_categorie"]))
            for c in plain_clean(folder) if has_video(c["video"])]


def test_clean_videos(spark, folder):
    check(records.clean_videos(spark, folder), plain_videos(folder))


def test_unknown_grammar_rows(spark, folder):
    want = [c for c in plain_clean(folder)
            if has_video(c["video"]) and c["grammar_categorie"] == "unknow"]
    check(records.unknown_grammar_rows(spark, folder), want)


def test_video_manifest_labels_follow_rec_id(spark, folder):
    rows = sorted(plain_videos(folder), key=lambda c: c["rec_id"])
    want = [dict(c, path="videos/" + file_label(i)) for i, c in enumerate(rows)]
    check(records.video_manifest(spark, folder), want)


def test_sign_dataset_build_returns_the_manifest(spark, folder, scratch_dir):
    built = records.sign_dataset_build(spark, folder, out_dir=scratch_dir)
    check(built, [dict(r.asDict()) for r in records.video_manifest(spark, folder).collect()])
    for part in ("quarantine", "records", "dictionary", "clean_videos", "category_counts", "manifest"):
        assert os.path.isdir(os.path.join(scratch_dir, part))


def test_gloss_text_mismatch(spark, folder):
    per: dict[str, list[int]] = {}
    for c in plain_clean(folder):
        n = per.setdefault(c["categorie"], [0, 0, 0])
        n[0] += 1
        n[1] += c["text"] is not None and c["gloss"] is not None and c["text"] != c["gloss"]
        n[2] += c["text"] == ""
    want = [{"categorie": k, "n_records": v[0], "n_mismatch": v[1], "n_empty_text": v[2]}
            for k, v in per.items()]
    check(records.gloss_text_mismatch(spark, folder), want)


def test_homonym_glosses(spark, folder):
    hrefs: dict[str, set] = {}
    for c in plain_clean(folder):
        if c["href"] is not None and c["gloss"] is not None:
            hrefs.setdefault(c["gloss"], set()).add(c["href"])
    want = [{"gloss": g, "n_hrefs": len(h)} for g, h in hrefs.items() if len(h) > 1]
    check(records.homonym_glosses(spark, folder), want)


def utf8(s: str) -> bytes:
    return s.encode("utf-8")


def test_column_profile(spark, folder):
    rows = plain_videos(folder)
    want = []
    for col in ("gloss", "grammar_categorie", "categorie", "video"):
        vals = [r[col] for r in rows]
        present = [v for v in vals if v is not None]
        want.append({"column_name": col, "n_rows": len(vals), "n_null": len(vals) - len(present),
                     "n_distinct": len(set(present)),
                     "min_value": min(present, key=utf8) if present else None,
                     "max_value": max(present, key=utf8) if present else None})
    check(records.column_profile(spark, folder), want)


def test_approx_distinct_glosses_within_five_percent(spark, folder):
    exact: dict[str, set] = {}
    for c in plain_clean(folder):
        exact.setdefault(c["categorie"], set())
        if c["gloss"] is not None:
            exact[c["categorie"]].add(c["gloss"])
    got = {r.categorie: r.n_glosses for r in records.approx_distinct_glosses(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_category_counts_wide_is_one_row_of_the_counts(spark, folder):
    wide = records.category_counts_wide(spark, folder).collect()
    counts = Counter(c["categorie"] for c in plain_clean(folder) if has_video(c["video"]))
    assert len(wide) == 1
    assert wide[0].asDict() == dict(counts)
