"""Quality rules, personal data and URL verdicts against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from fleetscope.llm import pii, quality, urls
from tests.llm.rows import documents

SPACE = r"[^\x20\x09-\x0D]+"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up personal data; the card numbers are the usual test numbers.
PERSONAL = [
    "write to a.b@c.d-e.org or x@y, z%1@q.com-w%x@y.z.", "é😀 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111", "+1 (555) 123-4567 +1 2 +44 20 7946 0958 +123456789012345678",
    "Dear James Miller, call (555) 234-5678 or tel 555-234-5678. SSN 123-45-6789",
    "@@ a@b.c@d.e +5 +( 1 2 3", "9" * 4000, "a." * 4000 + "@b.c", "1-2 " * 3000, "+1 " + "(" * 3000,
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p[-9:]) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_personal_data(spark):
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(PERSONAL)], "doc_id long, text string"))
    want = Counter()
    for r in docs.collect():
        spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, r.text or "") if valid(k, m.group())]
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        counts = Counter(k for k, _, _ in spans)
        want[(r.doc_id, *(counts[k] for k in PATTERNS), hashlib.sha256(text.encode()).hexdigest())] += 1
    got = pii.find(docs).collect()
    assert Counter(tuple(r)[:-1] for r in got) == want
    found = next(r.spans for r in got if r.doc_id == 104)
    assert "name:5:17" in found and "phone:24:38" in found and "ssn:" in found


# Made-up sentences; braces mark what is personal data, brackets what only looks like it.
LOOSE = """Dear {Priya Patel}, thank you.|Signed {Hans Müller}|We met {Thomas Becker} there.|Ask Mr {Omar Haddad} now.|My name is {Ana Sousa}.
They live in [Thomas Street] now.|It flows into [Jean River] there.|See the [Blue House] there.|He likes [Green Lake] best.|[The Apache] group.
We saw [Lorem Ipsum Dolor] again.|We went to [New York] again.|At the [Paris Airport] again.|under the [Apache License] here.|In [North County] it rains.
Contact {Laura Blanc} or {Maria Lopez}.|Regards, {Wei Zhang}|ssn {123-45-6789} on file|social security {078-05-1120}|order [000-12-3456] sent|part [999-00-0000]
call (555) 012-3456|phone {415-555-2671} today|Tel. {(212) 555-0187}|invoice [123-456.7890] paid|version [000 123 4567] out|serial [111-11-1111] x
iban {DE89 3704 0044 0532 0130 00} ok|bank account {GB29 NWBK 6016 1331 9268 19}|token [XX99ABCD1234EFGH5678] end|hash [ZZ12ABCDEABCDEABCDEABCDE] end""".replace("\n", "|").split("|")


def test_labelers_disagree_and_most_loose_candidates_are_judged_right(spark):
    texts, right, wrong = [], set(), set()
    for i, marked in enumerate(LOOSE):
        plain = re.sub(r"[{}\[\]]", "", marked)
        texts.append((i, plain))
        for m in re.finditer(r"\{(.*?)\}|\[(.*?)\]", marked):
            (right if m[1] else wrong).add((i, m[1] or m[2]))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = set()
    for r in pii.find(docs).collect():
        for span in filter(None, r.spans.split(",")):
            _, start, end = span.split(":")
            found.add((r.doc_id, texts[r.doc_id][1][int(start) : int(end)]))
    precision, recall = len(found & right) / len(found), len(found & right) / len(right)
    assert precision >= 0.85 and recall >= 0.85 and len(wrong - found) >= 0.85 * len(wrong), (precision, recall, found - right, right - found)


def test_redaction_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org now", "en", 16, 7), (2, None, None, None, None)], "doc_id long, text string, lang string, n_chars long, spans int")
    got = pii.redacted(docs)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(1, "mail [EMAIL] now", "en", 16, 7), (2, None, None, None, None)]


def test_quality_measures(spark):
    extra = ["a b c d a b c x a b c d\n\nline\nline\n \n", "## a|b <c> " * 30, "u v " * 40, "The end of it all, and so on to the sea. " * 2]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(extra, 200)), "doc_id long, text string"))
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(SPACE, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[(r.doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)] += 1
    assert Counter(tuple(r)[:7] for r in quality.judge(docs).collect()) == want


def test_quality_agrees_with_labels(spark, sf):
    judged = quality.quality_report(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() >= 0.97 * judged.count()


def test_passing_rows_keep_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "the sea and the land of it all " * 9 + " ".join(f"w{i}" for i in range(90)), 5)], "doc_id long, text string, n_words int")
    assert quality.passing(docs).columns == docs.columns


@pytest.mark.parametrize(("url", "want"), [
    ("HTTP://A.Example.ORG/es/1?x#y", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
    ("http://shop.com/de/", ("shop.com", "/de/", "com/de/", "block")),
    ("http://x.org?a/b", ("x.org", "", None, "allow")),
    ("no scheme", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow")),
])
def test_url_rules(spark, url_model, url, want):
    row = urls.judge(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string"), urls.RULES, url_model).first()
    assert tuple(row) == (1, *want)


@pytest.fixture(scope="module")
def url_model(spark):
    return urls.train(urls.labelled_urls(spark))


def test_url_model_on_unseen_hosts(spark, url_model):
    # Made-up hosts that the training table does not hold.
    unwanted = ["lucky-casino", "casinoworld", "mobile-bets", "adult-stories", "pills-express", "spam-king", "ads-tracker", "pokerbets"]
    ordinary = ["national-gallery", "theatre-notes", "city-news", "open-library", "mathworld", "river-cruises", "gardening", "translation"]
    rows = [(f"https://www.{h}.example.net/en/{i}",) for i, h in enumerate(unwanted + ordinary)]
    pages = spark.createDataFrame([(i, u) for i, (u,) in enumerate(rows)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge(pages, urls.RULES, url_model).collect()}
    assert sum(got[i] == ("block" if i < len(unwanted) else "allow") for i in got) >= 15
