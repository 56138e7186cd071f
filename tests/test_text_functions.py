"""Column expressions against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelscope.functions.numbers import parse_decimal, parse_integer
from reelscope.functions.text import genre_pieces, release_year, review_tokens, split_fields, stopword_entry
from reelscope.plans.reviews import clean_reviews

# Letters whose lowercase is the same in Java and Python, plus the separators and symbols the rules care about.
ALPHABET = (
    "abcXYZ019 \t\n\r,.;:!?()[]+-*/\"'&%#|_@"
    "áàảãạăắằẳẵặâấầẩẫậđéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵ"
    "ÁĐÊÔƠƯ😀\x00\x1f"
)
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

BLANKS = "".join(chr(c) for c in range(0x21))


def py_fields(line: str) -> list[str]:
    parts = [p.strip(BLANKS) for p in line.split(",")]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_tokens(text: str) -> list[str]:
    cleaned = re.sub(r'["\n\r,.!?:;()\[\]+\-*/]', " ", text).lower()
    return [t for t in cleaned.split(" ") if t != ""]


def py_pieces(genres: str) -> list[str]:
    return [p.strip(BLANKS) for p in genres.split("|") if p.strip(BLANKS) != ""]


def py_year(title: str):
    m = re.search(r"\(([0-9]{4})\)$", title.rstrip(BLANKS))
    return int(m.group(1)) if m else None


def py_decimal(s: str):
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


def py_integer(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def run(spark, values, exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")
    return [tuple(r)[1:] for r in df.select("i", *[e("s") for e in exprs]).orderBy("i").collect()]


@SETTINGS
@given(texts)
def test_field_splitting(spark, lines):
    got = run(spark, lines, [split_fields])
    assert [list(g[0]) for g in got] == [py_fields(x) for x in lines]


@SETTINGS
@given(texts)
def test_review_tokens(spark, reviews):
    got = run(spark, reviews, [review_tokens])
    assert [list(g[0]) for g in got] == [py_tokens(x) for x in reviews]


@SETTINGS
@given(texts)
def test_genre_pieces_year_and_stop_entries(spark, values):
    got = run(spark, values, [genre_pieces, release_year, stopword_entry])
    assert [list(g[0]) for g in got] == [py_pieces(x) for x in values]
    assert [g[1] for g in got] == [py_year(x) for x in values]
    assert [g[2] for g in got] == [x.split("\t")[0] for x in values]


NUMBERISH = st.lists(
    st.one_of(
        st.text(alphabet="0123456789+-.eE, NaInfo", max_size=12),
        st.integers(min_value=-(2**40), max_value=2**40).map(str),
        st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f:.3f}"),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(NUMBERISH)
def test_number_parsing(spark, values):
    got = run(spark, values, [parse_decimal, lambda c: parse_integer(c, "int")])
    assert [g[0] for g in got] == [py_decimal(x) for x in values]
    assert [g[1] for g in got] == [py_integer(x) for x in values]


LABEL = st.sampled_from([None, "", "A", "B"])
REVIEW_ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "id", "1", "2", "01"]),
        st.one_of(st.none(), st.text(alphabet="ab AB,.x\t", max_size=20)),
        LABEL,
        LABEL,
        LABEL,
    ),
    min_size=1,
    max_size=30,
)


def py_clean(rows, stop):
    groups = {}
    for rid, review, *labels in rows:
        if rid is None or review is None or rid == "id":
            continue
        key = (rid, *[None if lab == "" else lab for lab in labels])
        for pos, tok in enumerate(py_tokens(review), start=1):
            if tok not in stop:
                groups.setdefault(key, []).append((pos, tok))
    return sorted((k[0], tuple(w for _, w in sorted(v)), *k[1:]) for k, v in groups.items())


@SETTINGS
@given(REVIEW_ROWS)
def test_clean_reviews_against_plain_python(spark, rows):
    schema = "id STRING, review STRING, aspect STRING, category STRING, sentiment STRING"
    reviews = spark.createDataFrame(rows, schema)
    stopwords = spark.createDataFrame([("x",), ("b",), ("B\tnote",)], "stopword STRING")
    got = sorted(
        (r.id, tuple(r.words), r.aspect, r.category, r.sentiment) for r in clean_reviews(reviews, stopwords).collect()
    )
    assert got == py_clean(rows, {"x", "b", "B"})
