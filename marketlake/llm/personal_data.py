"""Personal data in texts: exact patterns, and a bootstrapped search for identifiers they miss.

Emails, IP addresses, card numbers and phone numbers are found by their form. Each of them,
taken whole, seeds the search: the words around it become lexical patterns ("call _ now"),
scored by the share of their instances that are known identifiers. Instances of a pattern that
is nearly always personal data are identifiers too, whatever they look like ("name at host dot
com"), and help to score patterns in the next round.

Everything is DataFrame expressions. Regular expressions match possessively from the start of
a run only, so their time grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stored import discard, stored

#: Form of each kind of identifier, in the order in which kinds are listed.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Sign without which a text cannot hold the kind.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Words that an identifier between two words of context can have: spelt-out addresses are long.
MOST_WORDS = 12
#: A word and the space before it; words with digits that follow each other count as one.
WORD = rf"\s*+([^\s0-9]++(?!\S)|[^\s0-9]*+[0-9]\S*+(?:\x20[^\s0-9]*+[0-9]\S*+){{0,{MOST_WORDS - 1}}}+)"
#: Known identifiers are rewritten in private-use characters, of which each kind has its own.
PLAIN = "".join(map(chr, range(32, 127)))
SIGNED = {kind: "".join(chr(0xE000 + 256 * i + ord(c)) for c in PLAIN) for i, kind in enumerate(FORMS)}
ANY_SIGN = r"[\x{E000}-\x{E3FF}]"
#: The open side of a pattern; no word is a blank. An empty word is the edge of the text.
OPEN = " "
#: Digits that a word needs to be judged by one word beside it.
LEAST_DIGITS = 6
#: Patterns are tried on one text in so many first.
FIRST_PART = 16
#: Rows that may be sent to every task: patterns are short, so this is some tens of MB.
SENT_ROWS = 1 << 18
LEAST_KNOWN = 5
LEAST_SHARE = 0.9
SPAN = "array<struct<start:int,end:int,value:string>>"
KINDS = "array<struct<kind:string,start:int,end:int>>"


def _located(text: Column, form: str) -> Column:
    """Matches with code point positions."""
    # One pair in an array: inside the lambda both lists are values and not computed again.
    once = F.array(F.struct(F.split(text, form, -1).alias("between"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found")))
    parts = F.get(F.transform(once, lambda pair: F.transform(pair["found"], lambda value, i: F.struct(
        F.length(F.get(pair["between"], i)).alias("skip"), value.alias("value")))), 0)
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + part["skip"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    return F.aggregate(parts, zero, place, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    return F.length(_digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """Start, end (exclusive) and value of every identifier of one known form."""
    spans = F.filter(_located(text, FORMS[kind]), lambda span: _valid(kind, span["value"]))
    plain = F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["value"])).cast(SPAN)
    possible = F.contains(text, F.lit(SIGNS[kind])) & F.regexp_like(text, F.lit("@" if kind == "email" else "[0-9]"))
    return F.when(possible, plain).otherwise(F.array().cast(SPAN))


def _signed(text: Column) -> Column:
    """The text with each known identifier as one word in the signs of its kind, as long as before."""
    own = F.regexp_replace(text, ANY_SIGN, "?")

    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(SIGNED[kind]).alias("signs")))

    spans = F.array_sort(F.concat(*map(places, FORMS)))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        start, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        value = F.call_function("translate", F.substring(text, start + 1, end - start), F.lit(PLAIN), span["signs"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.substring(own, state["at"] + 1, start - state["at"]), value).alias("out"))

    return F.when(F.size(spans) == 0, own).otherwise(
        F.aggregate(spans, zero, step, lambda s: F.concat(s["out"], F.substring(own, s["at"] + 1, F.length(own)))))


def _words(texts: DataFrame) -> DataFrame:
    """Lower-case words of every text between two empty ones, which are its edges.

    ``judged`` is false for texts without a word that :func:`_beside` holds for.
    """
    return texts.withColumn("signed", _signed(F.col("words"))).select("row", _beside(F.col("signed")).alias("judged"), F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower("signed"), F.lit(WORD), F.lit(1)), F.array(F.lit(""))).alias("words"))


def _places(words: DataFrame) -> DataFrame:
    """Every word that two others follow, with its number ``at``.

    The words of its text stay beside it. Columns taken from them are computed only where a
    join finds the word, so a search through all texts copies no words but those it finds.
    """
    return words.select("row", "words", F.posexplode("words").alias("at", "left")).where(F.col("at") < F.size("words") - 2)


def _triples(words: DataFrame) -> DataFrame:
    """Every word with its neighbours, and the number ``at`` of the one before it."""
    return _places(words).select("row", "at", "left", F.get("words", F.col("at") + 1).alias("value"), F.get("words", F.col("at") + 2).alias("right"))


def _beside(value: Column) -> Column:
    """Whether a word can be judged by a single word next to it: known identifiers and long numbers."""
    return F.regexp_like(value, F.lit(rf"{ANY_SIGN}|(?:[0-9][^0-9]*+){{{LEAST_DIGITS}}}"))


def _sent(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` as the side of a join: sent to every task if few, left to Spark otherwise."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _patterns(known: DataFrame) -> DataFrame:
    """Contexts of enough different identifiers, with the number and the kind of most of them."""
    around = F.array(F.struct("left", F.lit(OPEN).alias("right")), F.struct(F.lit(OPEN).alias("left"), "right"), F.struct("left", "right"))
    worded = F.filter(around, lambda p: (F.trim(p["left"]) != "") | (F.trim(p["right"]) != ""))
    each = known.select(F.explode(worded).alias("pattern"), "value", "kind").distinct()
    most = F.greatest(*FORMS)
    return (each.groupBy("pattern").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in FORMS]).where(most >= LEAST_KNOWN)
            .select("pattern.*", most.alias("known"), F.coalesce(*[F.when(F.col(k) == most, k) for k in FORMS]).alias("kind")))


def _sides(judged: DataFrame) -> DataFrame:
    """Each row of ``judged`` twice: for the pattern of the word before it and of the word after it."""
    sides = F.array(F.struct("left", F.lit(OPEN).alias("right")), F.struct(F.lit(OPEN).alias("left"), "right"))
    return judged.select("row", "at", "value", F.col("left").alias("before"), F.col("right").alias("after"), F.explode(sides).alias("side")
                         ).select("row", "at", "value", "before", "after", "side.*")


def _is_closed() -> Column:
    return (F.col("left") != OPEN) & (F.col("right") != OPEN)


def _likely(words: DataFrame, judged: DataFrame, patterns: DataFrame) -> DataFrame:
    """Patterns whose single words are identifiers often enough. Longer phrases can only lower that share."""
    closed = stored(patterns.where(_is_closed()), "personal-data-closed")
    places = _sides(judged).join(_sent(patterns), ["left", "right"]).select("left", "right", "value")
    if not closed.isEmpty():
        places = places.union(_triples(words).join(_sent(closed), ["left", "right"]).select("left", "right", "value"))
    counts = places.select("left", "right", F.xxhash64("value").alias("value")).distinct().groupBy("left", "right").agg(F.count("*").alias("all"))
    return patterns.join(counts, ["left", "right"], "left").where(F.col("known") >= LEAST_SHARE * F.coalesce("all", F.lit(0))).select(*patterns.columns)


def _instances(words: DataFrame, judged: DataFrame, patterns: DataFrame) -> DataFrame:
    """What stands in the gap of each pattern wherever it occurs, with the words around it.

    After a left word the phrase ends before the nearest word that closes one of its patterns,
    whatever its form. Each word meets one row of left words at most, and each word that
    follows one row of patterns. A single word does not tell where a phrase ends, so beside it
    only known identifiers and long numbers count.
    """
    pattern = F.struct("left", "right").alias("pattern")
    beside = (_sides(judged).join(_sent(stored(patterns.where(~_is_closed()), "personal-data-single")), ["left", "right"])
              .select("row", "at", F.lit(1).alias("size"), pattern, "known", "kind", "value", "before", "after"))
    closed = stored(patterns.where(_is_closed()), "personal-data-closed")
    if closed.isEmpty():
        return beside
    lefts = stored(closed.select("left").distinct(), "personal-data-lefts")
    near = F.slice("words", F.col("at") + 1, F.lit(MOST_WORDS + 2)).alias("near")
    ends = F.transform(F.slice("near", 3, MOST_WORDS), lambda word, i: F.struct((i + 1).alias("size"), word.alias("right")))
    value = F.array_join(F.slice("near", F.lit(2), F.col("size")), " ")
    nearest = (_places(words).select("row", "at", "left", near).join(_sent(lefts), "left")
               .select("row", "at", "near", "left", F.explode(ends).alias("end")).select("row", "at", "near", "left", "end.*")
               .join(_sent(closed), ["left", "right"])
               .groupBy("row", "at").agg(F.min_by(F.struct("near", "size", "left", "right", "known", "kind"), "size").alias("best"))
               .select("row", "at", "best.*")
               .select("row", "at", "size", pattern, "known", "kind", value.alias("value"), F.get("near", F.lit(0)).alias("before"),
                       F.get("near", F.col("size") + 1).alias("after"))
               .where((F.col("size") == 1) | ~F.regexp_like("value", F.lit(ANY_SIGN))))
    return nearest.union(beside)


def discover(texts: DataFrame) -> DataFrame:
    """What patterns learned from known identifiers give away: row, and ``added`` spans with their kind.

    ``texts`` has ``row``, the text as ``words`` and the spans of each known form.

    Every round learns patterns from all that is known, and looks at those not yet trusted. It
    ends when none of them proves right.
    """
    kind = F.coalesce(*[F.when(F.regexp_like("value", F.lit(f"[{signs[0]}-{signs[-1]}]")), k) for k, signs in SIGNED.items()])
    words = stored(_words(texts), "personal-data-words")
    # Six digits are six bytes, and any known identifier is longer.
    judged = stored(_triples(words.where("judged")).where((F.octet_length("value") >= LEAST_DIGITS) & _beside(F.col("value"))), "personal-data-judged")
    seeds = stored(judged.select("left", "value", "right", kind.alias("kind")).where("kind is not null").distinct(), "personal-data-seeds")
    known, trusted, found = seeds, None, None
    while True:
        patterns = _patterns(known)
        patterns = stored(patterns if trusted is None else patterns.join(trusted, ["left", "right"], "left_anti"), "personal-data-patterns")
        # More texts only add to what is not an identifier. A part of them refutes most patterns,
        # and all texts are searched for the others.
        for some in (words.where(F.pmod(F.xxhash64("row"), F.lit(FIRST_PART)) == 0), words):
            patterns = patterns if patterns.isEmpty() else stored(_likely(some, judged, patterns), "personal-data-likely")
        if patterns.isEmpty():
            break
        instances = stored(_instances(words, judged, patterns), "personal-data-instances")
        right = stored(instances.groupBy("pattern", "known").agg(F.count_distinct("value").alias("all"))
                       .where(F.col("known") >= LEAST_SHARE * F.col("all")).select("pattern"), "personal-data-trusted")
        if right.isEmpty():
            break
        trusted = right.select("pattern.*") if trusted is None else trusted.union(right.select("pattern.*"))
        new = instances.join(right, "pattern").where(~F.regexp_like("value", F.lit(ANY_SIGN)) & F.regexp_like("value", F.lit(r"[\p{L}\p{N}]")))
        found = new if found is None else found.union(new)
        known = seeds.union(found.select(F.col("before").alias("left"), "value", F.col("after").alias("right"), "kind")).distinct()
    discard(words)
    if found is None:
        return texts.select("row", F.array().cast(KINDS).alias("added")).limit(0)
    given = stored(found.groupBy("row", "at").agg(
        F.max_by(F.struct("size", "kind"), F.struct("size", "known", "kind")).alias("best")).select("row", "at", "best.*"), "personal-data-given")
    pieces = F.regexp_extract_all("signed", F.lit(WORD), F.lit(0))
    before, value = F.array_join(F.slice("pieces", F.lit(1), F.col("at")), ""), F.array_join(F.slice("pieces", F.col("at") + 1, F.col("size")), "")
    start = F.length(before) + F.length(value) - F.length(F.regexp_replace(value, r"^\s++", ""))
    end = F.length(before) + F.length(F.regexp_replace(value, r"(?<![.,;:!?])[.,;:!?]++$", ""))
    return (texts.join(_sent(given), "row").withColumn("signed", _signed(F.col("words"))).withColumn("pieces", pieces)
            .select("row", F.struct("kind", start.alias("start"), end.alias("end")).alias("span"))
            .groupBy("row").agg(F.collect_list("span").alias("added")))


def find(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), spans: str = "found",
         forms: bool = False) -> DataFrame:
    """Columns ``keep`` of every row with its identifiers.

    The column ``spans`` holds them as structs of ``kind``, ``start`` and ``end``, by kind and
    start, including those that only their context gives away; with ``forms``, one more column
    for each known form has the spans of that form. Positions count code points and ends are
    exclusive. A null text counts as empty. Repeated rows are searched each by itself.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    # A text that is kept anyway is not stored a second time.
    apart, source = ([], F.col("kept")[text]) if text in keep else ([F.col(text).alias("words")], F.col("words"))
    located = stored(docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), *apart,
                                 *[known_spans(words, k).alias(k) for k in FORMS]), "personal-data")
    texts = located.select("row", F.coalesce(source, F.lit("")).alias("words"), *FORMS)
    # Few rows are sent to the texts, which then stay where they are.
    added = _sent(stored(discover(texts), "personal-data-added"))

    def labelled(kind: str) -> Column:
        new = F.filter(F.coalesce("added", F.array().cast(KINDS)), lambda s: s["kind"] == kind)
        return F.array_sort(F.concat(with_kind(kind), new))

    return (located.join(added, "row", "left").withColumn("all", F.concat(*map(labelled, FORMS)))
            .select("kept.*", *(FORMS if forms else ()), F.col("all").alias(spans)))


def with_kind(kind: str) -> Column:
    """Spans of the column of a known form as structs of ``kind``, ``start`` and ``end``."""
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlaps become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], new).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(ordered, zero, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
