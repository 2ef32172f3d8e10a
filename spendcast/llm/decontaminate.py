"""Benchmark passages in a corpus, found through a positional inverted index.

The index is a table of postings (term, doc, pos) of every corpus word that
some benchmark item uses, written in one pass and spread over as many files as
the corpus has partitions. A search starts from the rarest terms: their
postings, shifted back by the term's place in the item, say where the item
would have to begin. Places on which two rare terms agree are then checked
term by term against the full lists. Everything is a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.joins import broadcast_if_small
from spendcast.session import checkpoint_root, new_scratch_dir
from spendcast.sources.sinks import write_new

# Words are runs of ASCII digits and letters and of all other characters
# beyond ASCII; everything else parts them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS_BY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Term of the one posting per document whose position is its number of words.
END = -1


def words_of(text: Column) -> Column:
    """Words in order, case as written."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WORDS_BY_CASE), "")


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Stored tables (item, place, term, item_words) and (word, term).

    Rows of equal words are one item text with several ids; ``item`` numbers
    the texts. Items without words are left out.
    """
    checkpoint_root(items.sparkSession)
    listed = F.transform(words_of(F.col(text_col)), lower_ascii)
    texts = (
        items.select(F.col(id_col).alias("item_id"), listed.alias("words")).where(F.size("words") > 0)
        .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("item", F.monotonically_increasing_id()).checkpoint()
    )
    placed = texts.select("item", "item_ids", F.size("words").alias("item_words"), F.posexplode("words").alias("place", "word"))
    vocabulary = placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).checkpoint()
    terms = placed.join(vocabulary, "word").select("item", "item_ids", "item_words", "place", "term").checkpoint()
    return terms, vocabulary


def build_index(docs: DataFrame, vocabulary: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write and return the postings (term, doc, pos) of vocabulary words.

    Each document also has one posting of the term ``END`` at the position
    after its last word. Documents keep their rows together, so the terms and
    documents of a file compress well and nothing is shuffled.
    """
    known = vocabulary.unionByName(docs.sparkSession.createDataFrame([("", END)], "word string, term long"))
    spoken = docs.select(
        F.col(id_col).alias("doc"), F.posexplode(F.concat(words_of(F.col(text_col)), F.array(F.lit("")))).alias("pos", "word")
    ).withColumn("word", lower_ascii(F.col("word")))
    write_new(spoken.join(broadcast_if_small(known), "word").select("term", "doc", "pos"), path)
    return docs.sparkSession.read.parquet(path)


def _starts(index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """(doc, item, shift) where two of a window's rarest terms stand as in the item."""
    counts = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    # A term that the corpus lacks rules its windows out, so it counts as the rarest.
    counted = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    item = (
        counted.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "n", "term"))).alias("terms"))
        .withColumn("span", F.least(F.size("terms"), F.lit(window)))
    )
    windows = item.select(
        "item", "span", "terms", F.explode(F.sequence(F.lit(1), F.size("terms") - F.col("span") + 1)).alias("at")
    )
    rare = windows.select("item", F.sort_array(F.transform(
        F.slice("terms", F.col("at"), F.col("span")), lambda t: F.struct(t["n"].alias("n"), t["place"].alias("place"), t["term"].alias("term"))
    )).alias("terms")).where(F.col("terms")[0]["n"] > 0)
    # The rank tells a window's rarest term from its second; both must agree.
    chosen = rare.select("item", F.col("terms")[0].alias("first"), F.element_at("terms", F.least(F.size("terms"), F.lit(2))).alias("second"))
    pairs = chosen.select(
        "item", F.col("first.place").alias("first"), F.col("second.place").alias("second"),
        F.col("first.term").alias("first_term"), F.col("second.term").alias("second_term"),
    ).distinct().checkpoint()
    points = pairs.select("item", F.col("first").alias("place"), F.col("first_term").alias("term")).unionByName(
        pairs.select("item", F.col("second").alias("place"), F.col("second_term").alias("term"))
    ).distinct()
    found = (
        index.join(broadcast_if_small(points.checkpoint()), "term")
        .select("doc", "item", (F.col("pos") - F.col("place")).alias("shift"), "place")
        .groupBy("doc", "item", "shift").agg(F.collect_set("place").alias("places"))
    )
    needed = pairs.groupBy("item").agg(F.collect_set(F.array("first", "second")).alias("needed"))
    agreed = F.exists("needed", lambda pair: F.forall(pair, lambda p: F.array_contains("places", p)))
    return found.join(broadcast_if_small(needed.checkpoint()), "item").where(agreed).select("doc", "item", "shift")


def exact_matches(index: DataFrame, terms: DataFrame, window: int = 10) -> DataFrame:
    """(doc, item, item_ids, pos, span): every occurrence of ``window`` words in
    a row from an item, or of a whole shorter item, starting at word ``pos``."""
    starts = _starts(index, terms, window).checkpoint()
    wanted = starts.join(broadcast_if_small(terms.select("item", "place", "term")), "item").select(
        "doc", "item", "shift", "place", "term", (F.col("shift") + F.col("place")).alias("pos")
    )
    docs = broadcast_if_small(starts.select("doc").distinct().checkpoint(), 50_000)
    postings = index.where(F.col("term") != END).join(docs, "doc", "left_semi")
    sizes = terms.select("item", "item_ids", "item_words").distinct()
    agreed = (
        wanted.join(postings, ["doc", "pos", "term"]).groupBy("doc", "item", "shift")
        .agg(F.sort_array(F.collect_set("place")).alias("places")).join(sizes, "item")
        .withColumn("span", F.least("item_words", F.lit(window))).where(F.size("places") >= F.col("span"))
    )
    runs = F.filter(
        F.sequence(F.lit(0), F.size("places") - F.col("span")),
        lambda i: F.get("places", (i + F.col("span") - 1).cast("int")) - F.get("places", i.cast("int")) == F.col("span") - 1,
    )
    return agreed.select("doc", "item", "item_ids", "shift", "span", "places", F.explode(runs).alias("i")).select(
        "doc", "item", "item_ids", (F.col("shift") + F.get("places", F.col("i"))).alias("pos"), "span"
    )


def near_matches(
    index: DataFrame, terms: DataFrame, slack: int = 5, share: float = 0.8, least_words: int = 10, agree: int = 2
) -> DataFrame:
    """(doc, item, item_ids, pos, matched): stretches of a document that hold at
    least ``share`` of an item's words, each near its place.

    Words may be missing, added or replaced in between. Near is within ``slack``
    words, or within as many as may be missing if those are more. Each word of
    the document stands for one word of the item. Items of fewer than
    ``least_words`` words are left out: with one word changed, they are often
    another sentence. A search starts where ``agree`` of an item's rarest words
    stand; so many are looked up that no match can lack them.
    """
    counts = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    sized = terms.where(F.col("item_words") >= least_words).withColumn(
        "needed", F.greatest(F.lit(agree), F.ceil(F.round(F.col("item_words") * share, 6)))
    ).withColumn("may_miss", F.col("item_words") - F.col("needed"))
    sized = sized.withColumn("width", F.greatest(F.lit(slack), "may_miss") + 1)
    ranked = (
        sized.join(counts, "term", "left").groupBy("item", "width", "may_miss")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))).alias("listed"))
    )
    rare = ranked.select("item", "width", F.inline(F.slice("listed", F.lit(1), (F.col("may_miss") + agree).cast("int"))))
    # Two neighbouring stretches of shifts overlap by half, so any shifts less
    # than ``width`` apart fall into one of them together.
    stretch = F.floor((F.col("pos") - F.col("place")) / F.col("width"))
    stretches = F.explode(F.array(stretch, stretch - 1)).alias("stretch")
    starts = (
        index.join(broadcast_if_small(rare.where("n > 0").select("item", "width", "place", "term").checkpoint()), "term")
        .select("doc", "item", "place", stretches).groupBy("doc", "item", "stretch")
        .agg(F.size(F.collect_set("place")).alias("places")).where(F.col("places") >= agree)
        .select("doc", "item", "stretch").checkpoint()
    )
    wanted = starts.select("doc", "item").distinct().join(broadcast_if_small(sized.select("item", "width", "place", "term").checkpoint()), "item")
    docs = broadcast_if_small(starts.select("doc").distinct().checkpoint(), 50_000)
    by_term = (
        index.join(docs, "doc", "left_semi").join(wanted, ["doc", "term"])
        .select("doc", "item", "term", "place", "pos", stretches).join(starts, ["doc", "item", "stretch"], "left_semi")
        .groupBy("doc", "item", "stretch", "term")
        .agg(F.least(F.size(F.collect_set("place")), F.size(F.collect_set("pos"))).alias("matched"), F.min("pos").alias("pos"))
    )
    return (
        by_term.groupBy("doc", "item", "stretch").agg(F.sum("matched").alias("matched"), F.min("pos").alias("pos"))
        .join(broadcast_if_small(sized.select("item", "item_ids", "needed").distinct().checkpoint()), "item")
        .where(F.col("matched") >= F.col("needed"))
        .groupBy("doc", "item", "item_ids").agg(F.max(F.struct("matched", (-F.col("pos")).alias("back"))).alias("best"))
        .select("doc", "item", "item_ids", (-F.col("best.back")).alias("pos"), F.col("best.matched").alias("matched"))
    )


def _listed_ids(matches: DataFrame, name: str) -> DataFrame:
    """(doc, name): the ids of all items matched in a document, as sorted texts.
    Items without an id leave the document an empty list."""
    return (
        matches.select("doc", F.explode_outer("item_ids").alias("item")).distinct()
        .groupBy("doc").agg(F.sort_array(F.collect_list(F.col("item").cast("string"))).alias(name))
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How much of each document stands in a benchmark: (id, n_words, n_hit, item_ids, near, near_ids).

    ``n_hit`` counts the words inside any exact match, once each, and
    ``item_ids`` lists the items found, as sorted texts. ``near`` says
    whether the document holds an entire item, as it is or reworded (see
    ``near_matches``), and ``near_ids`` lists these. NULL and wordless
    texts have no words. Rows that share an id count as one document with the
    words of the longest; NULL ids are left out. No items: nothing is hit.
    """
    spark = docs.sparkSession
    terms, vocabulary = item_terms(items)
    docs = docs.where(F.col(id_col).isNotNull())
    index = build_index(docs, vocabulary, new_scratch_dir(spark, "postings"), id_col, text_col)
    matches = exact_matches(index, terms, window).checkpoint()
    inside = matches.select("doc", F.explode(F.sequence(F.col("pos"), F.col("pos") + F.col("span") - 1)).alias("pos"))
    hit = inside.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    near = near_matches(index, terms, least_words=window)
    lengths = index.where(F.col("term") == END).groupBy("doc").agg(F.max("pos").cast("long").alias("n_words"))
    found = lengths.join(hit, "doc", "left").join(_listed_ids(matches, "item_ids"), "doc", "left")
    none = F.array().cast("array<string>")
    return found.join(_listed_ids(near, "near_ids"), "doc", "left").select(
        F.col("doc").alias("id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.col("near_ids").isNotNull().alias("near"), F.coalesce("near_ids", none).alias("near_ids"),
    )
