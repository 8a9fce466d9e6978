"""Fill-in-the-middle texts compared with a plain statement of the same cuts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tagmart.llm import fill_in_middle as fim
from tagmart.llm import jobs

UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain_form(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return n, "plain", None, None, text
    if four % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_unit_ends_match_the_pattern():
    rng = random.Random(1)
    pieces = ["a", "Z", "`", "{", "@", "[", "é", "ß", "日", "😀", "\x00", "\x7f", " ", "<", "abcdefgh", "\x80", "\xff", "1"]
    for size in [1, 2, 3, 7, 8, 9, 40] * 40:
        text = "".join(rng.choices(pieces, k=size))
        ends = fim.unit_ends(text.encode())
        total = fim.np.cumsum(fim.np.bitwise_count(ends), dtype=int)
        units = UNITS.findall(text)
        wanted = [len("".join(units[:k]).encode()) for k in range(len(units) + 1)]
        assert total[-1] == len(units) and [fim.end_of_unit(ends, total, k) for k in range(len(units) + 1)] == wanted


def test_documents_match_a_plain_statement(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", " \n", "word", "has <P> inside", "ends with <", "P> starts", "é ü 日本 😀 \x00", "long Text1 " * 40_000]
    texts += ["".join(rng.choices(["<", "S>", "ab", "é", "\n", "日", "x1"], k=rng.randint(1, 30))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "word", "x"), (None, "no id here", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.fill_in_middle_texts(spark, str(tmp_path)).collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = []
    for doc_id, text, _ in rows:
        *numbers, output = plain_form(doc_id, text)
        wanted.append((doc_id, *numbers, digest(output), digest(text or "")))
    assert sorted(map(tuple, got), key=repr) == sorted(wanted, key=repr)


def test_no_rows_and_parts(spark):
    draws = [F.lit(v).cast("long") for v in (1, 3)]
    rows = spark.createDataFrame([("one two",)], "text string").select("text", fim.cut_units(F.col("text"), *draws).alias("cuts"))
    made = rows.select(fim.fill_in_middle(F.col("text"), F.col("cuts"), F.lit("psm")).alias("m")).first().m
    assert tuple(made) == ("<P>one<S><M> two", "one", " two", "")
    assert rows.limit(0).count() == 0
