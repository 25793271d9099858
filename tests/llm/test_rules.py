"""URL rules, quality rules, personal data and page texts against plain definitions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from glosswork.llm import pii, quality, url_rules
from glosswork.llm.queries import SITE_RULES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_urls_get_the_longest_site_rule(spark):
    urls = ["http://a.example.org/es/x", "https://EXAMPLE.org/es", "x://example.org/en/12?q", "http://example.org/en/2#a/b",
            "http://badexample.org/es/", "http://shop.com/fr/1", "ftp://x.com/de/", "http://com/de/?u=http://z.org/", None,
            "no scheme/com/de/", "http://m.online-casino.net/", "http://x.net/a?online-casino", "http://x.net/Free-Bets/1",
            "http://casino.com/fr/online-casino", "", "http://y.com/FR/", "http://xorg/", "://org/", "http://org", "http://a.org:80/"]
    rules = tuple(url_rules.prefix_rule(*r) for r in SITE_RULES) + url_rules.SPAM_RULES

    def plain(url):
        _, found, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if found else "", re.S).groups()
        host = host.lower()
        fits = [(len(n), n, v) for n, v in SITE_RULES for h, _, p in [n.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        if fits:
            return host, path, *max(fits)[1:]
        spam = any(re.search(r.pattern, host + path) for r in url_rules.SPAM_RULES)
        return host, path, None, "block" if spam else "allow"

    pages = spark.createDataFrame(list(enumerate(urls + urls[:3])), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule if r.by_prefix else None, r.verdict)
             for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls + urls[:3])}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def plain_measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count, hit = Counter(runs), set()
    for i, r in enumerate(runs):
        if count[r] > 1:
            hit |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def test_measures_match_plain_counts(docs, odd_docs, no_docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    rows_found = quality.quality_ledger(docs).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows_found} == {i: plain_measures(t) for i, t in rows.items()}
    lines = ["a b\nc | <x>\n a b\n\n\na b\nc | <x>", "x y z x y z", "same\n" * 5]
    assert [tuple(map(int, m[:5])) for m in quality.measure([t.encode() for t in lines])] == [plain_measures(t) for t in lines]
    assert quality.quality_ledger(odd_docs).count() == 7
    assert quality.quality_ledger(no_docs).count() == 0


def test_capitals_count_in_every_script(spark):
    # Invented sentences.
    clean = ["Вчера в городе открыли новую школу номер {} рядом с NATO", "Χθες άνοιξε στην πόλη ένα νέο σχολείο {} κοντά στο NATO",
             "昨天 城里 开了 一所 新 学校 {} 靠近 NATO"]
    texts = [" ".join(c.format(i) if i == 0 else c.format(i).replace("NATO", "") for i in range(12)) for c in clean]
    texts += [texts[0].upper(), texts[1].upper()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bit = 1 << [r.name for r in quality.RULES].index("mostly_capitals")
    found = {r.doc_id: r for r in quality.quality_ledger(table).collect()}
    assert [found[i].failed & bit > 0 for i in range(5)] == [False, False, False, True, True]
    assert all(found[i].n_letters == sum(map(str.isalpha, t)) for i, t in enumerate(texts))


def test_ledger_bits_and_ablation(docs):
    ledger = quality.quality_ledger(docs)
    want = Counter()
    for r in ledger.collect():
        few, repeated = r.n_words < 50, 100 * r.n_repeat_words > 50 * r.n_words
        assert (r.failed & 1 > 0, r.failed & 2 > 0) == (few, repeated)
        want["few_words"] += few
        want["alone"] += few and not repeated
    table = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(ledger, "base").collect()}
    assert table["few_words"] == (want["few_words"], want["alone"])
    assert ledger.where(quality.fails("base")).count() == sum(1 for r in ledger.collect() if r.failed & 3)


PLAIN_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN_KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


#: Made up for the test; the numbers only pass their checksums.
PERSONAL = [
    "write to a.b+c@mail.example.com or x@y, then a@b.cc_x@d.ee.", "𝒳 é 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8 007.1.1.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111", "call +1 (609) 555-7932 or +44 20 7946 0958 +12",
    "account GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "phone (609) 555-7932", "id 123-45-6789, 000-45-6789",
    "@" * 50, "+" * 50 + "1 ", "9" * 20000, "a" * 20000 + "@", None, "", "x@y@z.com", "0.0.0.0" * 3, "5105105105105100 4012888888881881",
]


@pytest.fixture(scope="module")
def personal(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(PERSONAL)], "doc_id long, text string, m long")


def test_personal_data_matches_plain_patterns(personal):
    found = {r.doc_id: r.spans for r in pii.personal_data(personal).collect()}
    for i, t in enumerate(PERSONAL):
        assert [(s.start, s.rank, s.end, s.kind) for s in found[i] if s.rank < 4] == plain_spans(t)
    assert [s.kind for s in found[4] if s.rank > 3] == ["iban"]
    assert [s.kind for s in found[5]] == ["phone_local"] and [s.kind for s in found[6]] == ["national_id"]


def test_accounts_end_where_their_country_says(spark):
    # Made up for the test; the numbers only pass their checksum.
    accounts = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    after = ["", " Please pay", " BIC COBADEFF", " 2024", " 7 days", " A", ", then", " GB82WEST12345698765432"]
    texts = [f"to {a}{b}" for a in accounts for b in after]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in pii.personal_data(table).collect()}
    for i, t in enumerate(texts):
        account = accounts[i // len(after)]
        assert found[i][0] == (3, 3 + len(account)), t
        assert len(found[i]) == 1 + t.endswith(after[-1]) * (len(t) > 3 + len(account)), t


def test_redaction_covers_all_spans(personal, odd_docs, no_docs):
    found = {r.doc_id: r.text for r in pii.redact(personal).collect()}
    assert found[3] == "call [PHONE] or [PHONE] +12" and found[11] is None and found[12] == ""
    assert found[1].startswith("𝒳 é [IP] and 10.0.0.256, [IP].[IP] [IP]")
    again = pii.personal_data(pii.redact(personal))
    assert again.where(F.size("spans") > 0).count() == 0
    assert pii.redact(odd_docs).columns == odd_docs.columns and pii.redact(odd_docs).count() == 7
    assert pii.redact(no_docs).count() == 0


def test_thousands_of_addresses_in_one_text(spark):
    # Made up for the test.
    text = " ".join(f"name{i}@mail.example.com," for i in range(16_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pii.redact(table.limit(1).withColumn("text", F.lit("a@b.cc"))).collect()
    start = time.time()
    assert pii.redact(table).first().text == " ".join(["[EMAIL],"] * 16_000)
    assert time.time() - start < 5


def test_masking_across_the_borders_of_chunks(spark):
    # Made up for the test.
    texts = [t for n in (511, 512, 1018, 3000) for t in (f"{'é' * n} a@b.cc {'𝒳' * n}", f"a@b.cc {'x ' * n}a@b.cc", "-" * n + "\n a@b.cc")]
    found = pii.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {i: t.replace("a@b.cc", "[EMAIL]") for i, t in enumerate(texts)}


def test_own_rules_have_their_own_bits(docs):
    rules = quality.RULES[::-1]
    ledger = quality.quality_ledger(docs, rules=rules)
    want = quality.quality_ledger(docs).where(quality.fails("base")).count()
    assert ledger.where(quality.fails("base", rules=rules)).count() == want


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no";</script></head><body>
<nav><ul><li><a href="/x">x</a></li></ul></nav><!-- <p>no</p> --><div class="side ad">buy</div><article class="post"><h1>One &amp; two</h1>
<p><b>First   para</b>graph &lt;b&gt;<br>next<p>Second &eacute;&nbsp;&#x41;</p><div id="comments"><div>me too</div></div><form>x</form>
<p title="a > b">Last</p></article><p>related</p><footer>&copy;</footer></body></html>"""


def plain_own_text(pages, long):
    """Words of a page that no run of ``long`` words shared with another page covers, block by block."""
    runs = defaultdict(set)
    for i, blocks in enumerate(pages):
        words = " ".join(blocks).split(" ")
        for k in range(len(words) - long + 1):
            runs[tuple(words[k:k + long])].add(i)
    out = []
    for blocks in pages:
        places = [(b, w) for b, block in enumerate(blocks) for w in block.split(" ")]
        covered, inside = set(), set()
        for k in range(len(places) - long + 1):
            if len(runs[tuple(w for _, w in places[k:k + long])]) > 1:
                covered.update(range(k, k + long))
                if places[k][0] == places[k + long - 1][0]:
                    inside.update(range(k, k + long))
        left = []
        for b in range(len(blocks)):
            mine = [k for k, (own, _) in enumerate(places) if own == b]
            if not covered.issuperset(mine) and (words := [places[k][1] for k in mine if k not in inside]):
                left.append(" ".join(words))
        out.append("\n\n".join(left))
    return out


def test_site_rules_from_a_table(spark):
    listed = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("a-b.example.com/x.y/", "block"),
              ("com/", "allow"), ("com/", "block"), ("com/", "block"), (None, "block"), ("net/", None)]
    urls = ["http://example.org/es/1", "http://www.example.org/en/12", "http://example.org/en/2", "http://a-b.example.com/x.y/z",
            "http://a-b.example.com/xzy/z", "http://b.com/", "http://b.net/casino-win", "http://b.net/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = url_rules.site_rule_table(spark.createDataFrame(listed, "rule string, verdict string"))

    def judged(rules):
        return [tuple(r) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]

    both = table.unionByName(url_rules.rule_table(spark, url_rules.SPAM_RULES))
    few = tuple(url_rules.prefix_rule(*r) for r in listed[:4] + [("com/", "block")]) + url_rules.SPAM_RULES
    assert judged(both) == judged(few)
    assert [r[5] for r in judged(both)] == ["block", "block", "allow", "block", "block", "block", "block", "allow", "allow"]
