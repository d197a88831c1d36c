"""Personal data in text: an automaton finds anchors, local parsers grow and check them.

One Aho-Corasick pass over a text yields every at-sign, plus sign, digit, URL
scheme and account cue. Each anchor is handed to the parser of its kind, which
expands it to the left and right, validates it, and never looks at a character
twice, so a text is read in linear time however long its runs are.

Kinds, in output order:

* ``email``, ``ip`` (four parts up to 255), ``card`` (13 to 19 digits passing
  the Luhn sum), ``phone`` (international, 9 to 15 digits);
* ``url``: a link that carries a user name or password before its host;
* ``account``: the value after a cue such as ``password=``, the number after a cue
  in words ("account number is 12345678"), international bank account numbers with
  right check digits wherever they stand, and cloud access keys.

A null or empty text has no spans, and an empty table gives an empty result. Equal
rows get equal spans. Offsets count code points, ends are exclusive. Other columns
stay; one with the name of the output is replaced.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from feedlab.sources.tables import load

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("url", "account")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS_TYPE = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

# Words that announce an account identifier or secret when a separator and a value follow.
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "api-key", "account", "iban", "ssn", "passport")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AUTHORITY = re.compile(r"[^\s/?#@]++@[^\s/?#@]++")
VALUE = re.compile(r"[\"']? ?[:=] ?[\"']?([A-Za-z0-9_+/.-]{6,})")
# Up to three words such as "number is" may stand between a cue and a number.
WORDED = re.compile(r"(?: (?:number|no\.?|nr\.?|id|is|was)){0,3}:? ([0-9][0-9-]{5,}[0-9])(?![0-9A-Za-z])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "url"), ("AKIA", "key")):
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


ANCHORS = _automaton()


def luhn(digits: str) -> bool:
    """Check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    """Check-digit rule of international bank account numbers."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Every span of one text, by kind in the order of ``KINDS``, then by start."""
    out: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(("email", "digit", "ip", "card", "phone", "account"), 0)
    for last, (anchor, width) in ANCHORS.iter(text or ""):
        at = last - width + 1
        if anchor == "digit":
            if at < done["digit"]:
                continue
            done["digit"] = DIGITS.match(text, at).end()
            if at - 2 >= done["account"] and (m := IBAN.match(text, at - 2)) and not text[at - 3:at - 2].isalnum() and valid_iban(m.group()):
                done["account"] = m.end()
                out["account"].append(("account", at - 2, m.end()))
            if at >= done["ip"] and (m := IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
                    out["ip"].append(("ip", at, m.end()))
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    out["card"].append(("card", at, m.end()))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                out["email"].append(("email", start, m.end()))
        elif anchor == "phone":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                    out["phone"].append(("phone", at, m.end()))
        elif anchor == "url":
            start = at
            while start > 0 and at - start < 12 and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := AUTHORITY.match(text, last + 1)):
                out["url"].append(("url", start, m.end()))
        elif at >= done["account"]:
            m = ACCESS_KEY.match(text, at) if anchor == "key" else VALUE.match(text, last + 1) or WORDED.match(text, last + 1)
            if m and (anchor == "key" or any(c.isdigit() for c in m.group(1))):
                start = at if anchor == "key" else m.start(1)
                done["account"] = m.end()
                out["account"].append(("account", start, m.end()))
    return [span for kind in KINDS for span in out[kind]]


def redact_text(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    spans = sorted(find_spans(text), key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


@F.arrow_udf(SPANS_TYPE)
def _spans(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())] for t in texts]
    return pa.array(rows, pa.list_(SPAN))


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact_text(t.as_py()) for t in texts], pa.string())


def with_pii(docs: DataFrame, text: str = "text", out: str = "pii") -> DataFrame:
    """``docs`` with an array of spans ``(kind, start, end)`` of each whole text."""
    return docs.withColumn(out, _spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders; null texts stay null."""
    return docs.withColumn(text, _redacted(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kinds: Column, kind: str) -> Column:
    return F.size(F.filter(kinds, lambda k: k == kind))


def personal_data_query(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = with_pii(load(spark, base, "documents").select("doc_id", "text"))
    base_spans = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [_number(F.col("pii.kind"), kind).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base_spans), 256).alias("base_sha256"),
                        _listed(F.col("pii")).alias("spans"), F.size("pii").cast("bigint").alias("n_spans"))
