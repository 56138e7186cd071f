"""Lines that repeat an earlier line up to one edited character.

Two such lines agree in their first or their second half. Lines that share a half
emit all variants of the other half with one character deleted, as hashed keys.
Equal variants join a line with the earliest one that has them, the distance of
the two is verified, and the earliest line is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shorter lines repeat another only if equal to it: one edit makes another word of them.
LEAST_CHARS = 20
EDITS = 1
#: Variants are put together from pieces of about so many characters, or of the root of a longer line's length.
PIECE_CHARS = 64


def half_keys(line: Column) -> Column:
    """The four ways in which a line can share a half with one of its length, one longer or one shorter.

    ``size`` is the shorter length of the two, ``half`` the hash of what must be
    equal, ``start`` and ``count`` where the other part begins and how long it is.
    """
    length = F.length(line)

    def way(size: Column, side: int) -> Column:
        middle = F.floor(size / 2).cast("int")
        second = middle + (length - size)
        equal = F.substring(line, F.lit(1), middle) if side == 0 else F.substring(line, second + 1, length)
        start = middle + 1 if side == 0 else F.lit(1)
        count = length - middle if side == 0 else second
        return F.struct(F.xxhash64(size, F.lit(side), equal).alias("half"), start.alias("start"), count.alias("count"), size.alias("size"))

    return F.array(*(way(length - shorter, side) for shorter in (0, 1) for side in (0, 1)))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two lines differ by one inserted, deleted or changed character at most.

    Their common beginning is found by halving steps, then what follows the edit must be equal.
    """
    left = lambda text, count: F.substring(text, F.lit(1), count)
    grown = lambda same, power: F.when((same + power <= F.least(F.length(a), F.length(b))) & (left(a, same + power) == left(b, same + power)), same + power).otherwise(same)
    powers = F.array(*(F.lit(1 << n) for n in range(29, -1, -1)))
    rest = lambda text, other, same: F.substring(text, same + 1 + (F.length(text) >= F.length(other)).cast("int"), F.length(text))
    equal_rest = F.transform(F.array(F.aggregate(powers, F.lit(0), grown)), lambda same: rest(a, b, same) == rest(b, a, same))[0]
    return (F.abs(F.length(a) - F.length(b)) <= 1) & equal_rest


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id column, line_no, kept_id, kept_line_no, edits)`` for each line to drop.

    Lines end at a line feed and are numbered from 0. A line is dropped if an
    earlier one, by id and then number, equals it or differs by one inserted,
    deleted or changed character; ``kept_`` names such a line. Lines of fewer than
    LEAST_CHARS characters must be equal. Blank lines and null texts drop nothing.
    A null id sorts first. Of rows that repeat an id, lines of equal number count as
    one line.
    """
    lines = (
        docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
        .where(F.rlike("line", F.lit(r"\S")))
        .withColumn("hash", F.xxhash64("line"))
    )
    place = F.struct("_id", "line_no")
    places = lines.select("hash", place.alias("place")).distinct()
    # Copies of a line are folded before its halves are compared with those of others.
    halves = F.when(F.length("line") >= LEAST_CHARS, F.transform(half_keys(F.col("line")), lambda k: k["half"]))
    distinct = lines.groupBy("hash").agg(F.min(place).alias("first"), F.min(halves).alias("halves"))
    distinct = distinct.checkpoint()
    first = distinct.select("hash", "first")
    same_half = Window.partitionBy("half")
    suspects = (
        distinct.select("hash", "first", F.explode(F.array_distinct("halves")).alias("half"))
        .withColumns({"a": F.min("hash").over(same_half), "b": F.max("hash").over(same_half)}).where("a < b")
        .groupBy("hash", "first").agg(F.collect_set("half").alias("halves"))
    )
    # Of a suspect's copies only the first one's text is fetched.
    held = lines.select("hash", place.alias("first"), "line").join(suspects, ["hash", "first"]).dropDuplicates(["hash"])
    # Each line has many variants, so even few lines are dealt over all tasks.
    held = held.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hash").checkpoint()

    # A variant without its nth character meets variants without theirs there, and whole parts. Its key is made
    # from the piece that lost a character and from hashes of what lies before and after it, so that a long line's
    # variants don't each need the whole line. A whole part has a key for each place where the longer one's piece may lie.
    part, width = F.substring(F.col("line"), F.col("way.start"), F.col("way.count")), F.greatest(F.lit(PIECE_CHARS), F.sqrt("way.size").cast("int"))
    rest = lambda start: F.xxhash64(F.substring(F.col("part"), start, F.length("part")))
    pieces = F.transform(
        F.sequence(F.lit(0), F.floor(F.length("part") / width).cast("int")),
        lambda n: F.struct(
            (n * width).alias("at"),
            F.xxhash64("way.half", F.substring(F.col("part"), F.lit(1), n * width)).alias("before"),
            F.substring(F.col("part"), n * width + 1, width).alias("text"),
            rest(n * width + width + 1).alias("after"),
            F.xxhash64(F.substring(F.col("part"), n * width + 1, width - 1), rest(n * width + width)).alias("whole"),
        ),
    )
    shortened = lambda i: F.concat(F.substring(F.col("piece.text"), F.lit(1), i - 1), F.substring(F.col("piece.text"), i + 1, F.length("piece.text")))
    variant = lambda cut, end: F.struct(cut.alias("cut"), F.xxhash64("piece.before", end).alias("variant"))
    cuts = F.filter(F.sequence(F.lit(1), F.greatest(F.length("piece.text"), F.lit(1))), lambda i: i <= F.length("piece.text"))
    variants = F.concat(
        F.array(variant(F.lit(0), F.col("piece.whole"))),
        F.transform(cuts, lambda i: variant(F.col("piece.at") + i, F.xxhash64(shortened(i), "piece.after"))),
    )
    emitted = (
        held.select("hash", "first", "line", "halves", F.explode(half_keys(F.col("line"))).alias("way"))
        .where(F.array_contains("halves", F.col("way.half")))
        .withColumn("part", part)
        .select("first", F.explode(pieces).alias("piece"))
        .select("first", F.explode(variants).alias("v"))
        .select("first", "v.cut", "v.variant")
    )
    # The earliest line with the same variant and cut, with the whole part, and, for whole parts, with any cut.
    same, any_cut = Window.partitionBy("variant", "cut"), Window.partitionBy("variant")
    is_whole = F.col("cut") == 0
    earlier = F.least(
        F.min("first").over(same),
        F.min(F.when(is_whole, F.col("first"))).over(any_cut),
        F.when(is_whole, F.min("first").over(any_cut)),
    )
    pairs = emitted.select("first", earlier.alias("kept")).where("kept < first").distinct()
    near = (
        pairs.join(held.select("first", "hash", "line"), "first")
        .join(held.select(F.col("first").alias("kept"), F.col("line").alias("other_line")), "kept")
        .where(within_one_edit(F.col("line"), F.col("other_line")))
        .groupBy("hash").agg(F.min("kept").alias("near"))
    )
    kept = F.coalesce(F.col("near"), F.col("first"))
    return (
        places.join(first, "hash").join(near, "hash", "left")
        .where(kept < F.col("place"))
        .select(
            F.col("place._id").alias(id_col), F.col("place.line_no").alias("line_no"),
            kept["_id"].alias("kept_id"), kept["line_no"].alias("kept_line_no"),
            F.when(F.col("near").isNull(), 0).otherwise(EDITS).alias("edits"),
        )
    )


def drop_lines(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated_lines`` names; all other columns stay as they are."""
    numbers = dropped.groupBy(F.col(id_col).alias("id")).agg(F.collect_set("line_no").alias("lines"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"))
    text = F.col("row")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, n: ~F.array_contains("lines", n)), "\n")
    joined = keyed.join(numbers, keyed["own_id"].eqNullSafe(numbers["id"]), "left")
    new = F.when(F.col("lines").isNull(), text).otherwise(kept)
    return joined.select(*((new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
