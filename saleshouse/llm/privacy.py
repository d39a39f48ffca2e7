"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Taking those out is not enough if a word that comes with them reveals them: a rare name
that always comes with the same phone number says as much as the number.  So the
corpus tells how strongly each term points to a protected entity: their
pointwise mutual information, as a share of the entity's own information.  Terms
above a threshold are generalised wherever the entity is mentioned.

Everything here is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.storage import Scratch

EMAIL, IP, CARD, PHONE, TERM = "email", "ip", "card", "phone", "term"
#: Order of the kinds in lists of spans.
KINDS = (EMAIL, IP, CARD, PHONE, TERM)

# What is matched, by kind.  The quantifiers give nothing back and a search starts only where
# a run does, so that long runs of letters or digits take linear time and no stack.
PATTERNS = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: A term is a run of letters and digits with a letter in it: bare digits are leftovers of other numbers.
WORD_RUN = r"\p{N}*+\p{L}[\p{L}\p{N}]*+"

SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Matches that are listed together before the lists are joined.
CHUNK = 64

#: Different texts that must have both a term and an entity before they count as evidence.
SUPPORT = 3
#: Share of an entity's information that a term may give away.
DISCLOSURE = 0.8


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == IP:
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == CARD:
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == PHONE:
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _fold(items: Column, out: str, add: Callable[..., tuple], reached: Callable[..., Column], shared: Callable[..., Column]) -> Column:
    """Walk through a list with a place in the text; a struct of the last place, ``at``, and ``out``, a list of lists.

    ``add`` maps place, item and ``shared`` to the next place and a new element of
    type ``out``.  Spark copies what a fold has gathered at each step, so elements are
    gathered in short chunks.  ``reached`` tells the place after a chunk from the one
    before it, and ``shared`` is worked out once per chunk from that place and its items.
    """
    starts = lambda every: F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(every) - 1), F.lit(CHUNK))
    chunks = _bound(items, lambda every: F.transform(starts(every), lambda i: F.slice(every, i + 1, CHUNK)))

    def elements(part: Column, start: Column) -> Column:
        def one(found: Column, item: Column, common: Column) -> Column:
            at, new = add(found["at"], item, common)
            return F.struct(at.alias("at"), F.concat(found["out"], F.array(new)).alias("out"))

        zero = F.struct(start.alias("at"), F.array().cast(f"array<{out}>").alias("out"))
        return _bound(shared(start, part), lambda common: F.aggregate(part, zero, lambda f, i: one(f, i, common), lambda f: f["out"]))

    def walked(parts: Column) -> Column:
        places = F.aggregate(parts, F.array(F.lit(0)), lambda p, part: F.concat(p, F.array(reached(F.element_at(p, -1), part))))
        return _bound(
            places,
            lambda p: F.struct(
                F.element_at(p, -1).alias("at"), F.zip_with(parts, F.slice(p, 1, F.size(parts)), elements).alias("out")
            ),
        )

    return _bound(chunks, walked)


def matches(text: Column, kind: str, pattern: Column) -> Column:
    """All leftmost matches that don't overlap, as structs of kind, start, end (exclusive) and value.

    Places count code points.  They follow from the lengths of the matches and
    of the text between them.
    """
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))

    def add(at: Column, pair: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        return end, F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))

    length = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))
    reached = lambda at, part: F.aggregate(part, at, lambda total, pair: total + length(pair))
    listed = F.flatten(_fold(pairs, SPAN, add, reached, lambda at, part: F.lit(0))["out"])
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.regexp_like(text, pattern), F.filter(listed, lambda s: s["value"].isNotNull())).otherwise(none)


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text (NULL: none), by kind and then by place."""
    text = F.coalesce(text, F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(matches(text, kind, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))

    return F.concat(*map(valid, PATTERNS))


def _digest() -> Column:
    """What tells a text from others."""
    return F.struct(F.xxhash64("text"), F.length("text")).alias("digest")


def _different_texts(docs: DataFrame) -> DataFrame:
    """Digest, entities and terms of each different text; words within personal data are no terms."""
    found = docs.select(_digest(), "text", personal_spans(F.col("text")).alias("spans")).where(F.col("text").isNotNull())
    others = F.regexp_extract_all(F.lower(_replaced("text", "spans", _blanks)), F.lit(WORD_RUN), F.lit(0))
    entities = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    found = found.select("digest", entities.alias("entities"), F.array_distinct(others).alias("terms"))
    return found.dropDuplicates(["digest"])


def revealing_terms(texts: DataFrame, scratch: Scratch, support: int, disclosure: float) -> DataFrame:
    """Columns entity, term: terms that give away at least ``disclosure`` of the entity's information.

    ``texts`` has a row for each different text, with its digest, entities and
    terms.  Copies are one piece of evidence; a term counts wherever in the text
    it stands.
    """
    total = texts.count()
    mentions = texts.select("digest", F.explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"))
    entities = entities.where((F.col("n_entity") >= support) & (F.col("n_entity") < total))
    mentions = scratch.save(mentions.join(entities, "entity"), "mentions")
    # A term that gives enough away is in at most so many texts, as no more than the entity's have both.
    reach = F.col("n_entity") * F.pow(total / F.col("n_entity"), F.lit(1 - disclosure)) * (1 + 1e-9)
    widest = mentions.agg(F.max(reach)).first()[0] or 0
    terms = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    terms = terms.where(F.col("n_term").between(support, widest))
    held = texts.join(mentions.select("digest"), "digest", "left_semi").select("digest", F.explode("terms").alias("term"))
    pairs = held.join(terms, "term").join(mentions, "digest").where(F.col("n_term") <= reach)
    pairs = pairs.groupBy("entity", "n_entity", "term", "n_term").agg(F.count("*").alias("n_both"))
    told = F.log(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    enough = told >= disclosure * F.log(total / F.col("n_entity"))
    return pairs.where((F.col("n_both") >= support) & enough).select("entity", "term")


def find_personal_data(docs: DataFrame, support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """Add ``spans`` and ``clean_text`` to documents.

    ``spans`` lists personal data by kind and place, then the terms that reveal
    it.  In ``clean_text`` each is replaced by its kind in brackets; overlapping
    spans share the first one's.  Both replace columns of these names, all others
    stay.  A NULL text has no spans and stays NULL.
    Texts without personal data stay as they are.  Equal texts get equal results.
    """
    scratch = Scratch(docs.sparkSession, "privacy")
    texts = scratch.save(_different_texts(docs), "texts")
    revealing = scratch.save(revealing_terms(texts, scratch, support, disclosure), "revealing")
    by_text = texts.select("digest", F.explode("entities").alias("entity")).join(revealing, "entity")
    by_text = scratch.save(by_text.groupBy("digest").agg(F.collect_set("term").alias("terms")), "terms")
    by_text = by_text.select(F.col("digest").alias("known"), "terms")
    # The documents' own columns travel in one, so that none of them clashes with those added here.
    kept = [c for c in docs.columns if c not in ("text", "spans", "clean_text")]
    marked = docs.select("text", F.struct(F.lit(0), *kept).alias("own"), personal_spans(F.col("text")).alias("base"))
    marked = marked.join(by_text, _digest() == F.col("known"), "left")
    # Terms are runs of letters and digits, so they need no quoting.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    none = F.array().cast(f"array<{SPAN}>")
    terms = F.when(F.col("terms").isNull(), none).otherwise(matches(_replaced("text", "base", _blanks), TERM, pattern))
    marked = marked.select("text", "own", F.concat("base", terms).alias("spans"))
    own = [F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns if c == "text" or c in kept]
    return marked.select(*own, "spans", _replaced("text", "spans", _label).alias("clean_text"))


def _replaced(text: str, spans: str, filler: Callable[[Column, Column], Column]) -> Column:
    """The text with ``filler`` of the place reached and the span in each span's place."""

    def add(at: Column, span: Column, common: Column) -> tuple[Column, Column]:
        gap = F.substr(common["text"], at - common["from"] + 1, F.greatest(F.lit(0), span["start"] - at))
        return F.greatest(at, span["end"]), F.concat(gap, filler(at, span))

    # A place deep in a text is found by counting from its start, so each chunk of spans gets its own stretch.
    def stretch(at: Column, part: Column) -> Column:
        return F.struct(at.alias("from"), F.substr(text, at + 1, F.greatest(F.lit(0), F.element_at(part, -1)["start"] - at)).alias("text"))

    reached = lambda at, part: F.greatest(at, F.array_max(F.transform(part, lambda s: s["end"])))
    placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    rest = lambda done: F.concat(F.array_join(F.flatten(done["out"]), ""), F.substr(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(_bound(_fold(F.array_sort(placed), "string", add, reached, stretch), rest))


def _label(at: Column, span: Column) -> Column:
    """The span's kind in brackets; overlapping spans share the first one's."""
    return F.when(span["start"] >= at, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")


def _blanks(at: Column, span: Column) -> Column:
    """As many spaces as the span has characters, so that all places stay."""
    return F.repeat(F.lit(" "), F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], at)))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
