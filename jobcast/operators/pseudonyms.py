"""Replace names by pseudonyms, in columns and inside texts, so that tables can be released and still join."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that may not stand beside a name.
WORD = "\\p{L}\\p{N}_"


def all_names(*columns: tuple[DataFrame, str]) -> DataFrame:
    """The distinct names of several columns; NULL and '' are none."""
    names = columns[0][0].select(F.col(columns[0][1]).alias("name"))
    for df, column in columns[1:]:
        names = names.union(df.select(column))
    return names.where("name <> ''").distinct()


class Pseudonyms:
    """Pseudonyms under one random key.

    They are hashes of key and name: equal names share one in every table, and
    without the key none can be computed.  The key is written to no table, but
    it stands in the query plans, so event logs of the run are not for release.
    """

    def __init__(self, names: DataFrame):
        self.key = secrets.token_hex(32)
        self.names = names

    def of(self, value: Column) -> Column:
        """The pseudonym of a whole value; NULL and '' stay."""
        code = F.concat(F.lit("n"), F.substring(F.sha2(F.concat(F.lit(self.key), value), 256), 1, 40))
        return F.when(value == "", value).otherwise(code)

    def in_texts(self, df: DataFrame, *columns: str) -> DataFrame:
        """``df`` with every name in its text ``columns`` replaced.

        A name is found with no letter, digit or '_' beside it; of overlapping
        names the leftmost counts, then the longest.  A name's first word has
        to be a whole word of the text, so an equi-join on words picks the
        names to look for in each text, and their number doesn't matter.
        """
        first_word = F.regexp_extract("name", f"[{WORD}]+", 0)
        names = self.names.select("name", first_word.alias("_word"))
        words = F.array_distinct(F.regexp_extract_all(F.concat_ws("\n", *columns), F.lit(f"[{WORD}]+"), F.lit(0)))
        if not names.where("_word = ''").isEmpty():  # names of signs alone may stand in any text
            words = F.array_append(words, F.lit(""))
        # equal hashes of different texts only add names to look for
        rows = df.withColumn("_texts", F.xxhash64(*columns))
        sought = rows.select("_texts", F.explode(words).alias("_word")).join(names, "_word")
        longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("name").alias("size"), "name"))))
        escaped = F.transform(longest_first, lambda n: F.regexp_replace(n["name"], "(\\p{Punct})", "\\\\$1"))
        pattern = F.concat(F.lit(f"(?<![{WORD}])(?:"), F.array_join(escaped, "|"), F.lit(f")(?![{WORD}])"))
        sought = sought.groupBy("_texts").agg(pattern.alias("_names"))

        def replaced(text: Column) -> Column:
            found = F.regexp_extract_all(text, F.col("_names"), F.lit(0))
            parts = F.transform(F.split(text, F.col("_names"), -1), lambda gap, i: F.concat(gap, F.coalesce(self.of(F.get(found, i)), F.lit(""))))
            return F.when(F.col("_names").isNull(), text).otherwise(F.array_join(parts, ""))

        return rows.join(sought, "_texts", "left").withColumns({c: replaced(F.col(c)) for c in columns}).select(*df.columns)
