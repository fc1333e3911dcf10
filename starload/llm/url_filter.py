"""URL filter: explicit host and path rules first, a learned judge for the rest.

Host names often run words together (`cheappills`). The best split of a name is
found with a unigram model and the Viterbi recurrence; a multinomial naive Bayes
model then scores the words of host and path. Both models are fitted on all URLs
given: word counts come from their host and path parts. Block examples are URLs
labelled as such; one without a label is an example when its host holds one of the
seed words as a part of its own. What is learned reaches run-together names and
words that merely keep such company.

A name met on several hosts is a word and may stay whole; one that a single host uses
is more likely its own, run together from words. The counts of all words stay in a
Spark table. Every distinct name is joined to those of its pieces that are words,
which is all that its split and score need.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.storage import written
from starload.llm.text import map_rows

#: (verdict, host and path prefix). The longest rule that fits a URL decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Host words that mark a URL as an example of what to block.
SEED_WORDS = (
    "ads", "adult", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery",
    "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
)

#: Pieces of longer names are tried as words up to this length; whole names count at any length.
LONGEST_PIECE = 32


def host_of(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?`, `#` or the end, with A-Z in lower case."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(_after_scheme(url), "/", 1))
    host = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the first `?`, `#` or the end."""
    rest = F.when(F.instr(url, "://") > 0, _after_scheme(url))
    stem = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    slash = F.instr(stem, "/")
    return F.coalesce(F.when(slash > 0, F.substring(stem, slash, F.length(stem))), F.lit(""))


def _after_scheme(url: Column) -> Column:
    return F.substring(url, F.instr(url, "://") + 3, F.length(url))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's."""
    chosen = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def names_in(text: Column) -> Column:
    """Runs of the letters a to z, in lower case."""
    return F.filter(F.split(F.lower(text), "[^a-z]+"), lambda w: F.length(w) > 0)


@dataclass(frozen=True)
class UrlModel:
    """Sums over all words and URLs; pairs are (among allowed URLs, among blocked URLs)."""

    n_words: int
    totals: tuple[int, int]
    urls: tuple[int, int]

    def split(self, name: str, words: dict[str, tuple[int, int]], is_word: bool = False) -> list[str]:
        """The most probable words of a run-together name, given the counts of those that occur in it.

        Unless the name is a word itself, it costs as much as an unknown one as a whole, or
        every name seen before would be its own best split. Single letters may fill gaps.
        """
        total = sum(self.totals) + 1
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = []
            for start in {0, *range(max(0, end - LONGEST_PIECE), end)}:
                word = name[start:end]
                counts = words.get(word)
                if counts and (is_word or word != name):
                    cost = -math.log(sum(counts) / total)
                elif end - start == 1 or start == 0 and end == len(name):
                    cost = math.log(total) + 4.0 * (end - start)
                else:
                    continue
                options.append((best[start][0] + cost, start))
            best.append(min(options))
        cuts, end = [], len(name)
        while end:
            start = best[end][1]
            cuts.append(name[start:end])
            end = start
        return cuts[::-1]

    def block_odds(self, name: str, words: dict[str, tuple[int, int]], is_word: bool = False) -> float:
        """What a name adds to the log odds: naive Bayes with add-one smoothing; words never seen say nothing."""
        totals = [n + self.n_words + 1 for n in self.totals]
        known = [words[w] for w in self.split(name, words, is_word) if w in words]
        return sum(math.log((c[1] + 1) / totals[1]) - math.log((c[0] + 1) / totals[0]) for c in known)


def pieces_of(name: str) -> set[str]:
    """The name and all parts of it that may be words. Single letters cost the same anywhere, so they aren't looked up."""
    return {name} | {name[i:j] for i in range(len(name)) for j in range(i + 2, min(len(name), i + LONGEST_PIECE) + 1)}


def fit_url_model(urls: DataFrame, seeds: tuple[str, ...] = SEED_WORDS) -> tuple[UrlModel, DataFrame]:
    """The sums, and a table of all names with what each adds to the log odds.

    URLs have the columns host, path and blocked (null where no label is known).
    """
    seeded = F.arrays_overlap(names_in(F.col("host")), F.array(*map(F.lit, seeds)))
    blocked = F.coalesce("blocked", seeded).cast("int").alias("blocked")
    labelled = urls.select(blocked, F.xxhash64("host").alias("host"), F.concat(names_in(F.col("host")), names_in(F.col("path"))).alias("names"))
    n, n_blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    on_several_hosts = F.min("host") < F.max("host")
    names = written(
        labelled.select("blocked", "host", F.explode("names").alias("name"))
        .groupBy("name")
        .agg(F.sum(1 - F.col("blocked")).alias("allowed"), F.sum("blocked").alias("blocked"), on_several_hosts.alias("shared"))
        .withColumn("is_word", F.col("shared") | F.col("name").isin(*seeds)),
        "url-names",
    )
    sums = names.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("allowed", "blocked"))).first()
    model = UrlModel(sums[0], (sums[1], sums[2]), (n - n_blocked, n_blocked))

    words = names.select(F.col("name").alias("piece"), "allowed", "blocked")
    schema = StructType.fromDDL("name string, is_word boolean, piece string")
    pieces = map_rows(names, ["name", "is_word"], lambda name, is_word: ((name, is_word, p) for p in pieces_of(name)), schema)
    known = pieces.join(words, "piece").groupBy("name", "is_word").agg(F.collect_list(F.struct("piece", "allowed", "blocked")).alias("words"))

    def odds(name, is_word, found):
        yield name, model.block_odds(name, {w["piece"]: (w["allowed"], w["blocked"]) for w in found}, is_word)

    return model, map_rows(known, ["name", "is_word", "words"], odds, StructType.fromDDL("name string, odds double"))


def judge_urls(pages: DataFrame, id_column: str = "page_id", rules=RULES, label_column: str | None = None) -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    `label_column` names a boolean column that is true for known URLs to block, false for
    known good ones and null for all others; these are told apart by the seed words.

    A null URL, or one without `://`, has an empty host and path, fits no rule
    and is judged on the class sizes alone. Repeated rows stay repeated.
    """
    label = F.col(label_column) if label_column else F.lit(None).cast("boolean")
    urls = pages.select(F.col(id_column).alias("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), label.alias("blocked"))
    model, odds = fit_url_model(urls)
    urls = urls.withColumn("key", F.sha2(F.concat("host", "path"), 256))  # short, as it goes along with every name
    names_of_url = F.concat(names_in(F.col("host")), names_in(F.col("path")))
    names = urls.select("key", names_of_url.alias("names")).dropDuplicates(["key"]).select("key", F.explode("names").alias("name"))
    in_order = F.array_sort(F.collect_list("odds"))  # so that rounding does not depend on the order of rows
    scores = names.join(odds, "name").groupBy("key").agg(F.aggregate(in_order, F.lit(0.0), lambda a, x: a + x).alias("odds"))

    prior = math.log((model.urls[1] + 1) / (model.urls[0] + 1))
    total = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.lit(prior) + F.coalesce("odds", F.lit(0.0))))
    verdict = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    for given, rule in rules:
        verdict = F.when(F.col("rule") == rule, given).otherwise(verdict)
    return (
        urls.join(scores, "key", "left")
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("block_probability", 1 / (1 + F.exp(-total)))
        .select(F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"), "block_probability")
    )
