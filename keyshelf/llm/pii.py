"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts scores.

Everything is a built-in Spark expression over one row, so a scan finds all
spans without a shuffle.  A null text has no spans, like an empty one; other
columns of the input pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.spans import count_of, listed, matched_spans

# The last loops are possessive and starts inside a longer run are ruled out
# beforehand.  Neither changes what is found; both keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![A-Za-z0-9+().-])\(?0[0-9]{1,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])"

# Words near a span that speak for its kind.
CONTEXT = {
    "email": r"\b(e-?mail|contact|write|address)\b",
    "ip": r"\b(ip|host|server|address|client)\b",
    "card": r"\b(card|visa|mastercard|credit|debit|payment)\b",
    "phone": r"\b(phone|tel|telephone|mobile|cell|call|fax)\b",
    "iban": r"\b(iban|account|bank|konto|transfer)\b",
    "local_phone": r"\b(phone|tel|telephone|telefon|mobile|cell|call|fax)\b",
}
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _as_int(digit: Column) -> Column:
    return F.when(digit == "", 0).otherwise(F.ascii(digit) - 48)


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled (less 9 above 9); the sum is a multiple of ten."""
    backwards = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(backwards, lambda d, i: F.when(i % 2 == 0, _as_int(d)).otherwise(
            F.when(_as_int(d) > 4, _as_int(d) * 2 - 9).otherwise(_as_int(d) * 2))),
        F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The international account number check: country and check digits moved to the end, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(c == "", rest).when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(moved, F.lit(0), add) == 1


def _scored(kind: str, start: float):
    """``start``, raised towards 1 when a word of the kind's context stands nearby."""
    return lambda found, around: F.when(around.rlike(CONTEXT[kind]), F.lit(round((start + 1) / 2, 3))).otherwise(F.lit(start))


def _digit_count(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


def personal_spans(text: Column, min_score: float = 0.6) -> Column:
    """All personal data in ``text`` as spans, by kind (email, ip, card, phone, iban, local_phone), then start.

    The first four kinds count whenever pattern and validator agree.  An iban
    counts when its checksum holds; a phone number without a country code only
    when nearby words lift its score to ``min_score``.
    """
    text = F.coalesce(text, F.lit(""))
    parts_fit = lambda found, _: F.forall(F.split(found, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"))
    local = _scored("local_phone", 0.4)
    digit = text.rlike("[0-9]")
    return F.concat(
        matched_spans(text, "email", EMAIL, _scored("email", 0.9), needs=F.contains(text, F.lit("@"))),
        matched_spans(text, "ip", IP, _scored("ip", 0.7), parts_fit, digit),
        matched_spans(text, "card", CARD, _scored("card", 0.8),
                      lambda found, _: _digit_count(found, 13, 19) & passes_luhn(_digits(found)), digit),
        matched_spans(text, "phone", PHONE, _scored("phone", 0.8), lambda found, _: _digit_count(found, 9, 15),
                      F.contains(text, F.lit("+"))),
        matched_spans(text, "iban", IBAN, _scored("iban", 0.9), lambda found, _: passes_mod97(found), digit),
        matched_spans(text, "local_phone", LOCAL_PHONE, local, lambda found, around: local(found, around) >= min_score,
                      digit),
    )


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal") -> DataFrame:
    """``docs`` with the spans of personal data of each row in column ``out``."""
    return docs.withColumn(out, personal_spans(F.col(text)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, positions and scores."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    base = F.filter("personal", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count_of(F.col("personal"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"),
        F.transform("personal", lambda s: s["score"]).alias("scores"))
