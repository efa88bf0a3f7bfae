"""Secret scans: long tokens found in texts, and a random forest that removes the false alarms.

Every long run of key-like characters is a finding, and so is every value, however short, that is assigned to
a credential's name.  A word may hold several.  The forest judges each by its length, its character transitions, how much of it a dictionary covers, where the text comes from and the words next
to it.  It is trained from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.columns import document_key, let, text_words
from syncframe.sources.tables import materialize, new_run_dir, read_table

#: A run of at least 16 characters as keys, tokens and passwords have them.
VALUE = r"[A-Za-z0-9+/_\-]{16,}"
#: Names before a value that announce a credential.
CREDENTIAL_NAMES = r"(?i)(passw(or)?d|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credential|auth)"
_ASSIGN = r"""\\?["']?(?::=|=>|[=:])"""
#: A value in quotes, or up to a delimiter; `&` is one only before the next name of a query string.
_ASSIGNED = r"""(?:(?<=")[^"\\]+(?=\\?")|(?<=')[^'\\]+(?=\\?')|(?:[^\s"'`,;&<>(){}\[\]\\]|&(?![\w.\-]+=))+)"""
_CREDENTIAL = r"(?i:[\w\-]*(?:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credentials?|auth))"
#: Groups 1 and 2: a credential's name and its value.  Groups 3 and 4: another name, if any, and a long run.
FINDING = rf"""({_CREDENTIAL}){_ASSIGN}\\?["']?({_ASSIGNED})|(?:([A-Za-z_][\w\-]*){_ASSIGN}\\?["']?)?({VALUE})"""
#: Keys that providers mark with a prefix of their own.
PROVIDER_KEYS = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-[A-Za-z0-9-]{16,}$|^sk_live_[A-Za-z0-9]{16,}$"
#: Frequent parts of words in the languages of the corpus; keys hardly contain them.
WORD_PARTS = (
    "tion ing ment keit heit schaft ung lich isch ence ance able ness ation ción idad mente ando iendo eau eux que les des der die das und "
    "the and for are with ver ent ter ist ion ous ive est ere her hat sch ein ich cht ado ida oso par pro con com dis sub int"
).split()
NUMBERS = ["length", "digits", "capitals", "transitions", "variety", "coverage", "hexadecimal"]


def findings(docs: DataFrame) -> DataFrame:
    """One row per suspicious value: doc_id, key (of the document, also without a doc_id), source, word_no (from
    0), value, name and the words around it.

    `name` is what is assigned the value, in the same word or in those before it, as in `name = value`.  A word
    with several values has a row for each.  Texts are searched whole; null texts have no findings.
    """
    word = lambda w, k: F.coalesce(F.get(w, k), F.lit(""))

    def found(w: Column) -> Column:
        assigns = lambda x: x.contains("=") | x.contains(":")
        suspicious = lambda x, k: x.rlike(VALUE) | assigns(x) | ((k > 0) & assigns(word(w, k - 1)))
        listed = F.transform(w, lambda x, k: F.when(suspicious(x, k), F.struct(
            k.alias("word_no"), x.alias("word"), word(w, k - 2).alias("earlier"), word(w, k - 1).alias("before"), word(w, k + 1).alias("after"),
        )))
        return F.array_compact(listed)

    rows = docs.select("doc_id", document_key().alias("key"), F.col("source").cast("string").alias("source"), F.explode(let(text_words(F.col("text").cast("string")), found)).alias("f"))
    # A name in the words before is put in front, so that `name = value` reads like `name=value`.
    before = F.when(F.col("f.before").isin("=", ":", ":=", "=>"), F.concat("f.earlier", F.lit("="))).otherwise(F.col("f.before"))
    name = F.regexp_extract(before, rf"""([A-Za-z_][\w\-]*){_ASSIGN}$""", 1)
    whole = F.when(name != "", F.concat(name, F.lit("="), "f.word")).otherwise(F.col("f.word"))
    group = lambda k: F.regexp_extract_all("whole", F.lit(FINDING), F.lit(k))
    pairs = F.arrays_zip(group(1).alias("a"), group(2).alias("b"), group(3).alias("c"), group(4).alias("d"))
    rows = rows.withColumn("whole", whole).where(F.col("whole").rlike(FINDING)).select("*", F.explode(pairs).alias("p"))
    return rows.select("doc_id", "key", "source", "f.word_no", F.concat("p.b", "p.d").alias("value"), F.concat("p.a", "p.c").alias("name"), "f.before", "f.after")


def known_labels(found: DataFrame) -> DataFrame:
    """Findings that speak for themselves, with `secret`: 1 for a provider's key or a value assigned to a
    credential's name, 0 for values of letters only or digits only without such a name."""
    named = F.col("name").rlike(CREDENTIAL_NAMES)
    plain = F.col("value").rlike(r"^([A-Za-z_\-/]+|[0-9_\-/+]+)$")
    label = F.when(F.col("value").rlike(PROVIDER_KEYS) | (named & ~plain), 1).when(plain & ~named, 0)
    return found.withColumn("secret", label).where("secret is not null")


def _features(found: DataFrame) -> DataFrame:
    value = F.col("value")
    length = F.greatest(F.length(value), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / length
    # Characters by kind: letters a and A, digits 0, others as they are.  A transition is a change of kind.
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    numbers = {
        "length": F.length(value).cast("double"),
        "digits": 1 - share("[0-9]"),
        "capitals": 1 - share("[A-Z]"),
        "transitions": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "coverage": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(WORD_PARTS), "")) / length,
        "hexadecimal": 1 - share("[0-9a-f]"),
    }
    near = F.array(F.concat(F.lit("name "), F.lower("name")), F.concat(F.lit("before "), F.lower("before")), F.concat(F.lit("after "), F.lower("after")), F.concat(F.lit("source "), F.coalesce("source", F.lit(""))))
    hashed = HashingTF(inputCol="_near", outputCol="_hashed", numFeatures=64).transform(found.withColumns({f"_{n}": c for n, c in numbers.items()}).withColumn("_near", near))
    return VectorAssembler(inputCols=[*(f"_{n}" for n in NUMBERS), "_hashed"], outputCol="_features").transform(hashed)


def judge_findings(found: DataFrame, labelled: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add `chance` and `is_secret` (a chance of 0.5 or more) to findings.

    `labelled` holds findings with `secret` 1 or 0; up to `max_labelled`, taken by hash, train the forest.  If
    they are all alike, or there are none, that one label applies to all, and without any every finding counts.
    """
    order = F.xxhash64("value", "doc_id", "word_no")
    chosen = labelled.orderBy(order, "doc_id", "word_no", "value").limit(max_labelled)
    kinds = [r[0] for r in chosen.select("secret").distinct().collect()]
    if len(kinds) < 2:
        judged = found.withColumn("chance", F.lit(float(kinds[0]) if kinds else 1.0))
    else:
        forest = RandomForestClassifier(featuresCol="_features", labelCol="secret", probabilityCol="_chances", numTrees=30, maxDepth=6, seed=7)
        model = forest.fit(_features(chosen)).setPredictionCol("").setRawPredictionCol("")
        judged = model.transform(_features(found)).withColumn("chance", F.get(vector_to_array("_chances"), F.lit(1)))
    return judged.select(*found.columns, "chance", (F.col("chance") >= 0.5).alias("is_secret"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Judged findings of all documents (doc_id, source, text); the forest learns from `labelled` findings, or
    from those that speak for themselves."""
    found = materialize(findings(docs), f"{new_run_dir(docs.sparkSession, 'secrets')}/findings")
    return judge_findings(found, known_labels(found) if labelled is None else labelled)


def mask_secrets(docs: DataFrame, judged: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in their text replaced by `mark`."""
    values = judged.where("is_secret").groupBy(F.col("key").alias("_key")).agg(F.collect_set("value").alias("_values"))
    # Longer values first, as they may hold shorter ones.  Short ones are also common words, so they go only where they are assigned.
    values = values.withColumn("_values", F.reverse(F.array_sort(F.transform("_values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))))))
    quoted = lambda v: F.concat(F.lit(r"""(?<=[=:>]["'\\\s]{0,8})\Q"""), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?!\w)"))
    plain = mark.replace("\\", "\\\\").replace("$", "\\$")
    masked = F.aggregate("_values", F.col("text").cast("string"), lambda text, x: F.when(
        x["n"] >= 16, F.replace(text, x["v"], F.lit(mark))
    ).otherwise(F.regexp_replace(text, quoted(x["v"]), F.lit(plain))))
    return docs.withColumn("_key", document_key()).join(values, "_key", "left").withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding in all documents, with the value shortened, and whether it is a secret."""
    judged = scan_secrets(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "word_no", "name", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("value"), F.length("value").alias("length"), "chance", "is_secret")
