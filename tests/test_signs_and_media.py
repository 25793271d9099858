"""Phrases as signs, changes between crawls, and downloads, against plain definitions."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from glosswork.operators.changes import sign_changes
from glosswork.operators.downloads import download_entries
from glosswork.operators.phrases import sign_phrases, sign_playlist
from glosswork.plans import records, site
from glosswork.sources.tables import read_table

from plain import fold, url_gloss


def plain_words(text):
    return tuple(re.findall(r"[^\W_]+", fold(text).lower()))


def plain_playlist(texts, videos):
    signs = defaultdict(set)
    for gloss, video in videos:
        if gloss is not None:
            signs[plain_words(gloss)].add(video)
    longest = max(map(len, signs), default=1)
    for text in {t for t in texts if t is not None}:
        words, at, pos = plain_words(text), 0, 0
        while at < len(words):
            n = next((n for n in range(min(longest, len(words) - at), 0, -1) if words[at:at + n] in signs), 1)
            piece = words[at:at + n]
            yield text, pos, " ".join(piece), tuple(sorted(signs.get(piece, ())))
            at, pos = at + n, pos + 1


def playlist_rows(df):
    return sorted((r.text, r.pos, r.words, tuple(r.videos)) for r in df.collect())


def test_playlist_takes_the_longest_sign_from_the_left(spark):
    videos = [("Buenos días", "v1"), ("buenos dias!", "v0"), ("días", "v2"), ("dias a todos", "v3"), ("¿?", "v4"), (None, "v5")]
    texts = ["¡Buenos DÍAS a todos!", "dias-a_todos", "¿?", "", None, "hola", "hola", "dias " * 500]
    signs = sign_phrases(spark.createDataFrame(videos, "gloss string, video string"))
    found = playlist_rows(sign_playlist(spark.createDataFrame([(t,) for t in texts], "text string"), signs))
    assert found == sorted(plain_playlist(texts, videos)) and len(found) == 3 + 1 + 1 + 500
    assert [r[2:] for r in found if r[0] == texts[0]] == [("buenos dias", ("v0", "v1")), ("a", ()), ("todos", ())]
    assert sign_playlist(spark.createDataFrame([("a b",)], "text string"), signs.limit(0)).count() == 2


def test_changes_of_each_kind(spark):
    link = lambda gloss: f"/word/1/x/0/?q={gloss}"
    old = spark.createDataFrame([(link("same"), ["b", "a"]), (link("same"), ["a"]), (link("gone"), ["no-video", None]),
                                 (link("changed"), ["a"]), (link("unread"), []), (None, ["z"])], "href string, videos array<string>")
    new = spark.createDataFrame([(link("same"), ["a", "b"], False), (link("changed"), [], False), (link("new"), ["n"], True),
                                 (link("unread"), ["a"], False), (link("unread"), [], True)],
                                "href string, videos array<string>, unread boolean")
    assert {r.gloss: tuple(r)[1:] for r in sign_changes(old, new).collect()} == {
        "same": ("same", ["a", "b"], ["a", "b"]), "gone": ("gone", [], []), "changed": ("changed", ["a"], []),
        "new": ("new", [], ["n"]), "unread": ("unread", [], ["a"])}


def test_change_report_reads_every_line_and_page(spark, data_root):
    odd = f"{data_root}/odd"
    old, new, unread = defaultdict(set), defaultdict(set), set()
    for row in read_table(spark, odd, "sign_records").collect():
        try:
            line = json.loads(row.line)
        except ValueError:
            continue
        if isinstance(line, dict) and line.get("href") is not None:
            video = line.get("video")
            old[url_gloss(line["href"])] |= set(video if isinstance(video, list) else [video]) - {None, "no-video"}
    read = {r.url for r in read_table(spark, odd, "site_pages").where("status = 200 AND html IS NOT NULL").collect()}
    for row in site.sign_site_crawl(spark, odd).where(F.col("href").isNotNull()).collect():
        new[url_gloss(row.href)] |= set(row.videos)
        if "https://signs.example.org" + row.href not in read:
            unread.add(url_gloss(row.href))

    def status(gloss):
        if gloss not in new or gloss not in old:
            return "gone" if gloss in old else "new"
        return "unread" if gloss in unread else "same" if old[gloss] == new[gloss] else "changed"

    want = {g: (status(g), sorted(old.get(g, ())), sorted(new.get(g, ()))) for g in {*old, *new}}
    rows = site.site_change_report(spark, odd).collect()
    assert {r.gloss: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


@pytest.fixture()
def service(tmp_path):
    """A made-up media service that notes each request, and fails for URLs with ``bad``."""
    log = tmp_path / "requests"
    log.mkdir()

    def fetch(url):
        (log / uuid.uuid4().hex).write_text(url)
        if "bad" in url:
            raise TimeoutError(url)
        return url.encode() * 3

    def asked():
        return sorted(f.read_text() for f in log.iterdir())

    return fetch, asked


def test_each_url_is_fetched_once_and_copied_for_each_entry(spark, scratch_dir, service):
    fetch, asked = service
    out = f"{scratch_dir}/media"
    rows = [("v/0.mp4", "u1"), ("v/1.mp4", "bad"), ("v/2.mp4", "u1"), ("v/3.mp4", "é"), ("v/4.mp4", None), ("v/5.mp4", "bad")]
    entries = spark.createDataFrame(rows, "path string, video string")

    def run(table):
        return {r.path: (r.status, r.n_bytes, r.sha256) for r in download_entries(table, fetch, out).collect()}

    def outcome(url):
        data = url.encode() * 3
        return "stored", len(data), sha256(data).hexdigest()

    failed = ("failed", None, None)
    want = {"v/0.mp4": outcome("u1"), "v/2.mp4": outcome("u1"), "v/3.mp4": outcome("é"),
            **dict.fromkeys(("v/1.mp4", "v/4.mp4", "v/5.mp4"), failed)}
    assert run(entries) == want and asked() == ["bad", "u1", "é"]
    assert sorted(os.listdir(f"{out}/v")) == ["0.mp4", "2.mp4", "3.mp4"]
    with open(f"{out}/v/2.mp4", "rb") as copy:
        assert copy.read() == b"u1u1u1"
    # Only what failed, and what is new, is requested by the next run.
    more = entries.union(spark.createDataFrame([("v/6.mp4", "u1"), ("v/7.mp4", "u2")], entries.schema))
    assert run(more) == {**want, "v/6.mp4": outcome("u1"), "v/7.mp4": outcome("u2")}
    assert asked() == ["bad", "bad", "u1", "u2", "é"]
    with pytest.raises(ValueError, match="held u1 before"):
        run(spark.createDataFrame([("v/0.mp4", "u2")], entries.schema))
    assert download_entries(entries.limit(0), fetch, f"{scratch_dir}/none").count() == 0


def test_download_job_lists_what_it_stored(spark, data_root, scratch_dir, service):
    fetch, _ = service
    odd, out = f"{data_root}/odd", f"{scratch_dir}/job"
    done = records.video_download_job(spark, odd, fetch, out)
    manifest = records.video_manifest(spark, odd)
    assert {(r.path, r.video) for r in done.collect()} == {(r.path, r.video) for r in manifest.collect()}
    listed = spark.read.option("header", True).option("multiLine", True).csv(f"{out}/manifest")
    assert listed.columns == ["path", "gloss", "grammar-categorie", "categorie"]
    assert {r.path for r in listed.collect()} == {r.path for r in done.where("status = 'stored'").collect()}
