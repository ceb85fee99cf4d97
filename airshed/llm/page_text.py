"""Extract the main text of web pages by what their site repeats on every page.

The pages of one host are laid over each other as one tree.  Entropy tells how
much each place of the tree varies, in its look (the elements under it) and in
its text: an article differs on every page, a menu or notice hardly does.  A
text is judged by its place and by how many pages have the same text there, so
one that a few pages share stays, and a notice among an article's paragraphs
goes.  Its importance joins that with what the markup itself declares: declared
furniture always goes, a declared article always stays, and for all other
texts the tree decides.  Pages of one host with the same texts count as one, as
copies don't tell what is furniture.

Nulls and odd rows: a page without html has an empty text; a page whose address
is null or has no host belongs to the nameless site; a page alone on its site,
or there with its copies only, loses only declared furniture; repeated rows are extracted row by row; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, fresh_folder
from .page_tree import PLAIN, PageTree, number
from .url_filter import host_and_path

#: Weight of the declared part in a text's importance; the tree has the rest.
DECLARED = 0.6
#: Texts of less importance are removed.
LEAST_IMPORTANCE = 0.5

_BLOCK = pa.struct([("place", pa.int64()), ("part", pa.float32()), ("text", pa.string()), ("trait", pa.int64())])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, looks = [], []
        for html in batch.column(3):
            page = PageTree(html.as_py() or "")
            blocks.append([(place, part, text, number(text)) for place, part, text in page.blocks])
            looks.append([(place, page.looks.get(place, 0)) for place in {b[0] for b in page.blocks}])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(blocks, pa.list_(_BLOCK)), pa.array(looks, pa.list_(pa.struct([("place", pa.int64()), ("trait", pa.int64())])))],
            ["id", "url", "site", "blocks", "looks"])


def parsed(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id``, ``url``, ``site``, the text ``blocks`` of each page, and the ``looks`` of their places."""
    read = pages.select(F.col(id_col).cast("long").alias("id"), "url", host_and_path(F.col("url"))[0].alias("site"), "html")
    return read.mapInArrow(_parsed, "id long, url string, site string, "
                           "blocks array<struct<place: long, part: float, text: string, trait: long>>, "
                           "looks array<struct<place: long, trait: long>>")


def repeated_texts(pages: DataFrame) -> DataFrame:
    """``site``, ``place``, ``trait`` and ``variety`` of undeclared texts that several pages of a site have at one place.

    Variety is 1 where no two pages agree and 0 where all do: the mean of the
    text's own and its place's.  A place's is the entropy of its texts, in units
    of the largest that so many pages can have, and where elements stand under
    it, the mean of that and the entropy of its looks.
    """
    texts = F.array_distinct(F.transform("blocks", lambda b: F.struct(
        b["place"].alias("place"), b["trait"].alias("trait"), (b["part"] == PLAIN).alias("undeclared"))))
    once = pages.select("site", "looks", texts.alias("texts")).withColumn("copy", F.xxhash64("texts")).dropDuplicates(["site", "copy"])
    traits = once.select("site", F.lit(True).alias("look"), F.inline("looks"), F.lit(False).alias("undeclared")).unionByName(
        once.select("site", F.lit(False).alias("look"), F.inline("texts")))
    counts = traits.groupBy("site", "place", "look", "trait").agg(F.count("*").alias("n"), F.bool_or("undeclared").alias("undeclared"))
    places = counts.groupBy("site", "place").agg(
        F.sum(F.when(F.col("look"), F.col("n"))).alias("n_pages"),
        F.bool_or(F.col("look") & (F.col("trait") != 0)).alias("has_elements"),
        F.bool_or("undeclared").alias("any_undeclared"),
        *[F.expr(f"sum(if({which} look, n * ln(n), 0)) / sum(if({which} look, n, 0))").alias(name)
          for which, name in (("", "same_look"), ("not", "same_text"))]).where("any_undeclared and n_pages > 1")
    same_place = F.when(F.col("has_elements"), (F.col("same_look") + F.col("same_text")) / 2).otherwise(F.col("same_text"))
    same = (same_place + F.log("n")) / 2 / F.log("n_pages")
    repeated = counts.where(~F.col("look") & F.col("undeclared") & (F.col("n") > 1))
    return repeated.join(places.drop("any_undeclared"), ["site", "place"]).select("site", "place", "trait", (1 - same).alias("variety"))


def importance(part: Column, variety: Column) -> Column:
    return DECLARED * part + (1 - DECLARED) * variety


def dull_places(pages: DataFrame) -> DataFrame:
    """``site``, ``copy`` and ``dull``, the marks of unimportant texts, of each set of equal pages that has some.

    Texts meet their importance by site, place and text, so neither a large
    site nor a text that stands on all its pages is gathered anywhere: ``dull``
    is no longer than a page.
    """
    # Declared texts need no tree.
    dull = repeated_texts(pages).where(importance(F.lit(PLAIN), F.col("variety")) < LEAST_IMPORTANCE).drop("variety")
    undeclared = F.filter("blocks", lambda b: b["part"] == PLAIN)
    texts = F.transform(undeclared, lambda b: F.struct(b["place"].alias("place"), b["trait"].alias("trait")))
    held = pages.select("site", "copy", F.inline(texts)).distinct().join(dull, ["site", "place", "trait"])
    return held.groupBy("site", "copy").agg(F.collect_list(mark("place", "trait")).alias("dull"))


def mark(place: Column | str, trait: Column | str) -> Column:
    """A number for a text at its place."""
    return F.xxhash64(place, trait)


def extract(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``text``, the main text, and ``n_chars``, its length, for each page's id and ``url``.

    Pages are parsed once; their blocks, and the marks of what goes from them,
    are stored in the shared folder.  So Spark knows how large the marks are
    when it brings them to the pages.
    """
    spark = pages.sparkSession
    where = fresh_folder(checkpoint_dir(spark), "pages")
    parsed(pages, id_col).withColumn("copy", F.xxhash64("blocks")).write.option("compression", "zstd").parquet(f"{where}/blocks")
    blocks = spark.read.parquet(f"{where}/blocks")
    dull_places(blocks).write.parquet(f"{where}/dull")
    placed = blocks.join(spark.read.parquet(f"{where}/dull"), ["site", "copy"], "left")
    is_dull = lambda b: F.coalesce(F.array_contains("dull", mark(b["place"], b["trait"])), F.lit(False))
    # A declared article outweighs any tree, and declared furniture is outweighed by none.
    kept = F.filter("blocks", lambda b: (b["part"] > PLAIN) | ((b["part"] == PLAIN) & ~is_dull(b)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return placed.select(F.col("id").alias(id_col), "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
