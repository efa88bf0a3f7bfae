"""Allow and block decisions for page addresses: explicit rules first, then a model of what they have in common.

The model is a logistic regression on hashed character n-grams of host and path.  It is trained from a small
table of labelled addresses and decides those that no rule covers.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.sources.tables import read_table

#: Rules as host and path, and what they decide.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Words of site names that are to be blocked: gambling, adult content, pills, quick money, advertising, spam and cracks.
BLOCKED_WORDS = """
casino poker roulette blackjack jackpot slots bingo lottery betting bets gamble wager porn xxx adult nude erotic escort cams hentai
viagra cialis pills meds steroids weightloss payday loans fastcash getrich crypto-profit forex prizes giveaway winner sweepstakes
ads adserver banners popups clicks tracking tracker pixels affiliate spam backlinks linkfarm followers warez keygen cracked torrents replica
""".split()
#: Words of site names that are fine: everyday subjects.
ALLOWED_WORDS = """
library garden weather museum news university history recipes theatre astronomy cycling science hospital mathematics health books
maps school river music travel hotel kitchen bakery coffee family parents children football tennis chess hiking mountain forest ocean
animals birds horses dogs biology chemistry physics medicine nursing dentist pharmacy law justice government council election economy
bank insurance taxes software python linux database network design fashion furniture flowers wedding photo camera film radio letters
poetry language grammar dictionary translation church cathedral castle island village street bridge railway airport bicycle motor
engine energy solar water recycling farming wine cheese bread fishing sailing climbing yoga dance painting pottery knitting jewelry
additions credits trackside adulthood sunset betterment clickable scamper pixelart admission loanwords winery
""".split()
#: Words that say nothing about a site and stand in names of both kinds.
COMPANIONS = "best online my top the club hub world live shop now zone free cheap buy get new old big night quick hot videos store tips".split()
#: Beginnings of syllables; with a vowel behind them they make up names that mean nothing and are fine.
ONSETS = "b br c ch cl d dr f fl g gr h j k l m n p pl pr qu r s sh sl st str t th tr v w wh y z".split()


def example_names() -> dict[str, list[str]]:
    """Made-up site names by verdict.

    A word to block stands alone and beside fine words, companions and meaningless names, so that whatever is around it
    carries no weight.  Fine words stand beside each other in the same way.
    """
    chance = random.Random(11)
    meaningless = ["".join(chance.choice(ONSETS) + chance.choice("aeiou") for _ in range(2 + i % 2)) + chance.choice(["", "n", "r", "s"]) for i in range(400)]
    others = ALLOWED_WORDS + COMPANIONS * 4 + meaningless

    def named(words: list[str], times: int) -> list[str]:
        pairs = [chance.sample([word, chance.choice(others)], 2) for word in words for _ in range(times)]
        return words + [chance.choice(["-", ""]).join(pair) for pair in pairs]

    return {"block": named(BLOCKED_WORDS, 20), "allow": named(ALLOWED_WORDS, 6) + named(COMPANIONS, 6) + meaningless}


#: What surrounds a name; names of both kinds get these in turn, so that only names tell the two kinds apart.
PAGES = ["www.{}.example.com/en/12", "{}.example.net/de/31077.html", "blog.{}.example.org/fr/8/", "m.{}.example.net/es/4105", "{}.example.org/en/90214"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path starts the address's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        own_host, slash, own_path = rule.partition("/")
        covers = (host == own_host) | host.endswith("." + own_host)
        fits.append(F.when(covers & path.startswith(slash + own_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def character_ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All runs of the given numbers of characters."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substr(text, start, F.lit(n)))

    return F.concat(*map(runs, sizes))


def with_verdicts(pages: DataFrame, labelled: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Pages (columns host and path, others kept) with block_score, the chance that an address is to be blocked.

    `labelled` holds host, path and verdict (allow or block); up to `max_labelled` of its distinct rows, taken
    by hash, train the model.  If it is empty nothing is known against any address and the score is 0; if it
    holds one verdict only, that one applies to all.  An address with neither host nor path is scored like
    any other, from what the labels say overall.
    """
    rows = labelled.where("verdict in ('allow', 'block')").select("host", "path", "verdict").distinct()
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(max_labelled)
    counts = {r[0]: r[1] for r in rows.groupBy("verdict").count().collect()}
    if len(counts) < 2:
        return pages.withColumn("block_score", F.lit(1.0 if "block" in counts else 0.0))
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=1 << 16, binary=True)
    grams = character_ngrams(F.concat(F.lit("^"), F.coalesce("host", F.lit("")), F.coalesce("path", F.lit("")), F.lit("$")))
    examples = hashed.transform(rows.select(grams.alias("_grams"), (F.col("verdict") == "block").cast("double").alias("label")))
    model = LogisticRegression(featuresCol="_features", regParam=1e-4, standardization=False, maxIter=100).fit(examples)
    model = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_chances")
    scored = model.transform(hashed.transform(pages.withColumn("_grams", grams)))
    return scored.withColumn("block_score", F.get(vector_to_array("_chances"), F.lit(1))).drop("_grams", "_features", "_chances")


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses as host, path and verdict."""
    rows = [("http://" + PAGES[(i + k) % len(PAGES)].format(name), verdict) for verdict, names in example_names().items() for i, name in enumerate(names) for k in (0, 2)]
    host, path = host_and_path(F.col("url"))
    return spark.createDataFrame(rows, "url string, verdict string").select(host.alias("host"), path.alias("path"), "verdict")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score of every page.

    The longest matching rule decides; without one, an address is blocked if its score is 0.5 or more.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    scored = with_verdicts(ruled, labelled)
    verdict = F.coalesce(decided, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every page."""
    return judge_urls(read_table(spark, folder, "pages"), labelled_examples(spark))
