"""Find personal data in texts, and words that give it away, and sanitise both.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Words that stand beside one of these
can reveal it as well. How strongly is estimated from the corpus: the information that a word gives on
a value (their pointwise mutual information) as a share of the information in the value itself. A word
that only ever occurs beside one value reveals it fully. Words above one threshold are generalised,
above a second one removed, wherever they occur.

All steps are DataFrame functions; no Python code runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.shelves import first_row_per_id, one_row_per_id, real_id
from feedloom.llm.tables import read_table
from feedloom.session import ensure_checkpoint_dir

#: Kinds in the order of results, and how each begins and goes on. A match starts where a run of its first
#: characters starts or the last match ended, and takes runs whole, so matching takes linear time.
KINDS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = len(KINDS)
#: Characters on either side of a value within which words are looked at.
REACH = 60
#: A word must stand beside a value in so many different surroundings, so copies of a text are no evidence.
SURROUNDINGS = 2
GENERALISE, REMOVE = 0.7, 0.9

#: A word: letters, with single apostrophes and hyphens between them but not around them.
WORD = r"\p{L}[\p{L}\p{M}]*+(?:['-][\p{L}\p{M}]++)*+"
#: Terms are first looked for by a hash of so many values, in blocks of so many words.
HASHES, BLOCK_WORDS = 2**19, 1000


def is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0
    return (
        F.when(kind == 0, True)
        .when(kind == 1, value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == 2, F.when(F.length(digits).between(16, 19), luhn).otherwise(False))
        .otherwise(F.length(digits).between(8, 15))
    )


def find_values(docs: DataFrame) -> DataFrame:
    """A row for each value: ``doc_id``, ``kind`` (its place in ``KINDS``), ``start``, ``end``, ``value`` and the text beside it."""
    matches = docs.select(
        "doc_id", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in KINDS.items()]
    )
    cut = [F.when(F.size(k) > 0, F.split("text", p, -1)).alias(f"{k}_gaps") for k, p in KINDS.items()]
    matches = matches.where(" or ".join(f"size({k}) > 0" for k in KINDS)).select("doc_id", *KINDS, *cut)
    each = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(k).alias("values"), F.col(f"{k}_gaps").alias("gaps")) for i, k in enumerate(KINDS)])
    each = matches.select("doc_id", F.explode(each).alias("m")).select("doc_id", "m.*").where("size(values) > 0")
    each = each.withColumn("next", F.slice("gaps", 2, F.size("values")))
    each = each.select("doc_id", "kind", F.posexplode(F.arrays_zip("values", "gaps", "next")).alias("n", "m"))
    each = each.where("m.values is not null").select(
        "doc_id", "kind", "n", F.col("m.values").alias("value"), F.length("m.gaps").alias("gap"), F.length("m.next").alias("gap_after"),
        F.right("m.gaps", F.lit(REACH)).alias("before"), F.left("m.next", F.lit(REACH)).alias("after"),
    )
    so_far = Window.partitionBy("doc_id", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
    return each.where(is_valid(F.col("kind"), F.col("value"))).withColumn("start", F.col("end") - F.length("value"))


def words_beside(values: DataFrame) -> DataFrame:
    """A row for each whole word within reach of a value: ``term`` in lower case and where it lies."""
    left = F.struct((F.col("start") - F.length("before")).alias("from"), F.split("before", r"\s").alias("parts"),
                    (F.col("gap") > REACH).alias("cut_first"), F.lit(False).alias("cut_last"))
    right = F.struct(F.col("end").alias("from"), F.split("after", r"\s").alias("parts"),
                     F.lit(False).alias("cut_first"), (F.col("gap_after") > REACH).alias("cut_last"))
    surroundings = F.xxhash64("before", "after").alias("surroundings")
    value = F.concat_ws(":", "kind", F.lower("value")).alias("value")
    sides = values.select("doc_id", "kind", "n", value, surroundings, F.explode(F.array(left, right)).alias("side"))
    sides = sides.select("doc_id", "kind", "n", "value", "surroundings", "side.*")
    parts = sides.select("*", F.size("parts").alias("count"), F.posexplode("parts").alias("place", "part")).drop("parts")
    before = Window.partitionBy("doc_id", "kind", "n", "from").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("at", F.col("from") + F.sum(F.length("part") + 1).over(before) - F.length("part") - 1)
    whole = ~(F.col("cut_first") & (F.col("place") == 0)) & ~(F.col("cut_last") & (F.col("place") == F.col("count") - 1))
    word = F.regexp_extract("part", rf"^\p{{P}}*({WORD})\p{{P}}*$", 1)
    found = parts.where(whole).withColumn("word", word).where("length(word) > 2")
    start = F.col("at") + F.length(F.regexp_extract("part", r"^\p{P}*", 0))
    return found.select("doc_id", "value", "surroundings", F.lower("word").alias("term"), start.alias("start"), (start + F.length("word")).alias("end"))


def revealing_terms(docs: DataFrame, values: DataFrame, beside: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``share``: how much of the value's information the term gives."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("n_term")).checkpoint()
    total = F.lit(float(counts.agg(F.sum("n_term")).first()[0] or 1))
    together = beside.groupBy("value", "term", "surroundings").count().groupBy("value", "term").agg(
        F.sum("count").alias("n_both"), F.count("*").alias("surroundings")
    )
    alone = values.groupBy(F.concat_ws(":", "kind", F.lower("value")).alias("value")).agg(F.count("*").alias("n_value"))
    known = together.where(F.col("surroundings") >= SURROUNDINGS).join(alone, "value").join(counts, "term")
    gives = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_value")))
    share = gives / F.log(F.greatest(total / F.col("n_value"), F.lit(2.0)))
    return known.select("value", "term", F.least(share, F.lit(1.0)).alias("share")).where(F.col("share") >= GENERALISE)


def hash_filter(terms: DataFrame) -> Column:
    """One bit for each hash value, 64 to a number: 1 where a term has it. Its size does not depend on the number of terms."""
    place = F.pmod(F.xxhash64("term"), F.lit(HASHES))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    held = terms.select(F.floor(place / 64).alias("group"), bit.alias("bits"))
    empty = terms.sparkSession.range(HASHES // 64).select(F.col("id").alias("group"), F.lit(0).cast("long").alias("bits"))
    groups = held.unionByName(empty).groupBy("group").agg(F.bit_or("bits").alias("bits"))
    return groups.agg(F.sort_array(F.collect_list(F.struct("group", "bits")))["bits"].alias("held")).scalar()


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """A row for each place where one of the terms stands: ``doc_id``, ``start``, ``end`` and the term's ``share``.

    Words are tested against hashes of the terms while the texts are read, so only words that are likely terms leave
    that step, and no text is moved. Long texts are cut into blocks of words, whose lengths then tell where each begins.
    """
    docs = docs.select("doc_id", "text", hash_filter(terms).alias("held"))

    def likely(word: Column) -> Column:
        place = F.pmod(F.xxhash64(F.lower(word)), F.lit(HASHES))
        return F.getbit(F.get("held", F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1

    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    texts = docs.where(F.exists(words, likely)).select("doc_id", "held", words.alias("word"), F.split("text", WORD, -1).alias("gap"))
    steps = F.zip_with("gap", "word", lambda gap, word: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(word), F.lit(0)).alias("size"), F.when(likely(word), F.lower(word)).alias("term")
    ))
    begins = F.sequence(F.lit(1), F.size("steps"), F.lit(BLOCK_WORDS))
    blocks = texts.select("doc_id", steps.alias("steps")).select(
        "doc_id", F.posexplode(F.transform(begins, lambda begin: F.slice("steps", begin, BLOCK_WORDS))).alias("n", "block")
    )
    nothing = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,size:int,term:string>>").alias("found"))

    def take(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + step["gap"]
        hit = F.array(F.struct(start.alias("start"), step["size"].alias("size"), step["term"].alias("term")))
        found = F.when(step["term"].isNull(), so_far["found"]).otherwise(F.concat(so_far["found"], hit))
        return F.struct((start + step["size"]).alias("at"), found.alias("found"))

    blocks = blocks.select("doc_id", "n", F.aggregate("block", nothing, take).alias("block")).select("doc_id", "n", "block.*")
    before = F.sum("at").over(Window.partitionBy("doc_id").orderBy("n")) - F.col("at")
    hits = blocks.withColumn("before", before).select("doc_id", "before", F.explode("found").alias("hit")).join(terms, F.col("hit.term") == F.col("term"))
    start = F.col("before") + F.col("hit.start")
    return hits.select("doc_id", start.alias("start"), (start + F.col("hit.size")).alias("end"), "share")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document that holds personal data or words that reveal it.

    A span has ``kind`` (place in ``KINDS``; ``TERM`` for a revealing word), ``start`` and ``end`` (code points, end
    exclusive) and ``removed`` (false for words that are only generalised); spans are ordered by these. A revealing
    word inside a value has no span of its own. Null
    and empty texts hold none. Repeated ids count as one document; a null id is ``NO_ID`` here.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = one_row_per_id(docs)
    values = find_values(docs).checkpoint()
    beside = words_beside(values).checkpoint()
    terms = revealing_terms(docs, values, beside).groupBy("term").agg(F.max("share").alias("share")).checkpoint()
    terms = occurrences(docs, terms).withColumn("removed", F.col("share") >= REMOVE)
    spans = values.select("doc_id", "kind", "start", "end", F.lit(True).alias("removed")).unionByName(
        terms.select("doc_id", F.lit(TERM).alias("kind"), "start", "end", "removed")
    )
    earlier = Window.partitionBy("doc_id").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    value_end = F.coalesce(F.max(F.when(F.col("kind") < TERM, F.col("end"))).over(earlier), F.lit(0))
    spans = spans.withColumn("value_end", value_end).where((F.col("kind") < TERM) | (F.col("value_end") <= F.col("start")))
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "removed"))).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The table with personal data taken out of ``text``.

    A value gives way to its kind, as in ``[email]``, a generalised word to ``[word]``; a removed word goes. Of
    overlapping spans the first to start stands for all. A null text stays null. A repeated id keeps one row.
    """
    found = find_personal_data(docs)
    spans = found.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")
    earlier = Window.partitionBy("doc_id").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("kept_from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS], F.lit("[word]"))
    instead = F.when(F.col("start") < F.col("kept_from"), "").when((F.col("kind") == TERM) & F.col("removed"), "").otherwise(names[F.col("kind")])
    cuts = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "kept_from", instead.alias("instead")))).alias("cuts"),
        F.max("end").alias("rest_from"),
    )

    def piece(begin: Column, end: Column) -> Column:
        return F.substring("text", (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int"))

    clean = F.concat(
        F.array_join(F.transform("_cut.cuts", lambda c: F.concat(piece(c["kept_from"], c["start"]), c["instead"])), ""),
        piece(F.col("_cut.rest_from"), F.length("text")),
    )
    docs = first_row_per_id(docs)
    cuts = cuts.select(real_id().alias("_id"), F.struct("cuts", "rest_from").alias("_cut"))
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["_id"]), "left")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(clean).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = read_table(spark, sf_dir, "documents")
    names = F.array(*[F.lit(k) for k in [*KINDS, "term"]])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    spans = F.coalesce("spans", F.expr("array()").cast("array<struct<kind:int,start:bigint,end:bigint,removed:boolean>>"))
    found = one_row_per_id(docs).select("doc_id").join(find_personal_data(docs), "doc_id", "left").withColumn("spans", spans)
    counts = [number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    base = listed(F.filter("spans", lambda s: s["kind"] < TERM))
    return found.select(real_id(), *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
