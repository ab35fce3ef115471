"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form. A word can reveal them too: if most places in
the corpus where it stands are next to the same address or number, a reader who sees the word
alone knows the rest. How much a word reveals is its pointwise mutual information with the
entity, measured against the information in the entity itself; words beyond a threshold are
marked like the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import matched, saved

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of an entity that count as its neighbours.
NEAR = 5
#: Differing places where a word must neighbour an entity, so that copies of one text prove nothing.
LEAST_PLACES = 3
#: The share of an entity's information that a word may give away.
DISCLOSED = 0.95

# A search starts at the first digit of a run only: later starts can't succeed where it failed.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_TERM = re.compile(r"[^\W\d_]+")

_SPAN = "array<struct<kind:string,start:int,stop:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` outwards, so that long runs of letters cost one look."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL_BACKWARDS.match(text[max(done, at - 256) : at][::-1]).end()
        if start == at - 256:
            start = at - _LOCAL_BACKWARDS.match(text[done:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        if all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in found[0].split("."))):
            yield found.span()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", found[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", found[0])) <= 15:
            yield found.span()


_FINDERS = dict(zip(KINDS, (emails, ip_addresses, cards, phones), strict=True))


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end in code points of all personal data in a text, by kind, then place."""
    return [(kind, start, stop) for kind, find in _FINDERS.items() for start, stop in find(text)]


def _neighbours(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str]]:
    """For each entity with words near it: its value and these words, split by spaces."""
    found = []
    plain = text
    for _, start, stop in spans:  # parts of one entity don't count as words near another
        plain = plain[:start] + " " * (stop - start) + plain[stop:]
    for kind, start, stop in spans:
        value = text[start:stop].lower() if kind == "email" else _NOT_DIGITS.sub("", text[start:stop])
        before = _TERM.findall(plain[max(0, start - 200) : start].lower())[-NEAR:]
        after = _TERM.findall(plain[stop : stop + 200].lower())[:NEAR]
        if before or after:
            found.append((f"{kind}:{value}", " ".join([*before, "", *after])))
    return found


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    near = pa.list_(pa.struct([("entity", pa.string()), ("around", pa.string())]))
    for batch in batches:
        spans, neighbours = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            own = entities(text)
            spans.append([dict(zip(("kind", "start", "stop"), s, strict=True)) for s in own])
            neighbours.append([dict(zip(("entity", "around"), n, strict=True)) for n in _neighbours(text, own)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(spans, span), pa.array(neighbours, near)],
            ["doc_id", "text_key", "spans", "near"],
        )


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of the given terms in each text, outside its entities."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        spans = []
        for text, terms in zip(batch.column("text"), batch.column("terms"), strict=True):
            text, terms = text.as_py(), set(terms.as_py())
            taken = sorted((start, stop) for _, start, stop in entities(text))
            own, at = [], 0
            for found in _TERM.finditer(text):
                while at < len(taken) and taken[at][1] <= found.start():
                    at += 1
                free = at == len(taken) or found.end() <= taken[at][0]
                if free and found[0].lower() in terms:
                    own.append({"kind": "term", "start": found.start(), "stop": found.end()})
            spans.append(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(spans, span)], ["doc_id", "text_key", "terms"]
        )


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: ``doc_id, text_key, spans, terms``.

    Takes ``doc_id`` and ``text``; returns one row per row, with a hash of the text to tell rows
    of one id apart. ``spans`` lists kind, start and end, in code points, of e-mail and IP
    addresses, card and phone numbers, and ``terms`` the words that give such data away anywhere
    in the corpus. Both are empty for null and empty texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    kept = dict(docs.dtypes)["doc_id"]
    near = "array<struct<entity:string,around:string>>"
    found = saved(docs.mapInArrow(_found, f"doc_id {kept}, text_key long, spans {_SPAN}, near {near}"), "personal-data")
    places = found.select(F.explode("near").alias("n")).select("n.*").groupBy("entity", "around").agg(F.count("*").alias("n"))
    pairs = saved(_pairs(places), "personal-data")
    # How often these words stand anywhere. Counts are added up by word, not by text: only they are shuffled.
    candidates = saved(pairs.select("term").distinct(), "personal-data")
    words = docs.select("doc_id", "text_key", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
    uses = words.groupBy("term").agg(F.count("*").alias("uses")).join(candidates, "term", "left_semi")
    mentions = found.select(F.explode("spans")).count() if not pairs.isEmpty() else 0
    revealing = saved(_revealing(pairs, uses, places, mentions), "personal-data")
    terms = (
        words.join(revealing, "term", "left_semi")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_set("term").alias("terms"))
    )
    # Once stored, their size is known: few of them are broadcast, and no text is shuffled.
    terms = saved(terms, "personal-data")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    marked = docs.join(terms, same).select("doc_id", "text_key", "text", "terms")
    marked = marked.mapInArrow(_marked, f"doc_id {kept}, text_key long, terms {_SPAN}").distinct()
    marked = marked.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "terms")
    return found.join(marked, same, "left").select(
        "doc_id", "text_key", "spans", F.coalesce("terms", F.array().cast(_SPAN)).alias("terms")
    )


def _pairs(places: DataFrame) -> DataFrame:
    """Entities and words that stand near them in ``LEAST_PLACES`` differing places or more."""
    terms = F.array_distinct(F.array_remove(F.split("around", " "), ""))
    pairs = places.select("entity", "n", F.explode(terms).alias("term")).groupBy("entity", "term")
    return pairs.agg(F.count("*").alias("places"), F.sum("n").alias("together")).where(F.col("places") >= LEAST_PLACES)


def _revealing(pairs: DataFrame, uses: DataFrame, places: DataFrame, mentions: int) -> DataFrame:
    """Terms whose mutual information with an entity is ``DISCLOSED`` of the entity's own or more.

    With p(e) the share of all mentions that are of entity e, e holds -log p(e), and a term t next
    to it gives away log p(e|t) - log p(e).
    """
    seen = places.join(pairs.select("entity").distinct(), "entity", "left_semi").groupBy("entity").agg(F.count("*").alias("seen"))
    scored = pairs.join(uses, "term").join(seen, "entity")
    information = F.log2(F.lit(mentions + 1.0) / F.col("seen"))
    mutual = information + F.log2(F.least(F.col("together") / F.col("uses"), F.lit(1.0)))
    return scored.where((information > 0) & (mutual >= DISCLOSED * information)).select("term").distinct()


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts = pa.RecordBatch.from_struct_array(batch.column("row")), []
        for text, spans in zip(rows.column("text"), batch.column("found"), strict=True):
            text, out, at = text.as_py(), [], 0
            for span in sorted(spans.as_py() or [], key=lambda s: (s["start"], -s["stop"])):
                if span["start"] >= at:
                    out += [text[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["stop"])
            texts.append(None if text is None else "".join([*out, text[at:]]))
        yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data, and the words that reveal it, generalised to their kind, as in ``[email]``."""
    found = personal_data(docs).select("doc_id", "text_key", F.concat("spans", "terms").alias("found"))
    found = found.where(F.size("found") > 0).distinct()
    return matched(docs, found, "left").select("row", "match.found").mapInArrow(_redact, docs.schema)
