"""Document quality from a text classifier and the record of the document's site.

A logistic regression on words and layout judges each text.  What it finds is
averaged by site and by section of a site, with known labels in place of its
guesses, and each average is drawn towards the level above: a section towards
its site, a site towards the whole corpus (empirical Bayes).  How strongly
follows from how much sites differ, so small sites say little.  A document
itself is left out of its site's record.

The classifier is fitted on at most ``LABELS`` labelled documents; the
records of sites cover every document, through grouped sums.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.session import work_folder

# Labelled documents that the classifier is fitted on, the words it knows, and the documents a word must be in.
LABELS = 10_000
WORDS = 12_000
LEAST_DOCUMENTS = 10
LOWEST_SCORE = 0.5
# Bounds of the number of documents that a higher level's average counts for.
STRENGTH = (10.0, 10_000.0)


def _layout(text: str) -> list[Column]:
    """Shares of a text that set prose apart from lists, shouting and broken characters."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda kind: (F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))) / size
    return [share("A-Z"), share("0-9"), share(r"|{}\[\]<>=_/\\"), share("!?"),
            share("#$%&*@^~"), share(" "), share("\n"), share(".,;:"), F.log1p(F.length(text).cast("double"))]


class QualityModel:
    """Word vocabulary and logistic regression fitted on labelled texts."""

    def __init__(self, labelled: DataFrame):
        """Fit on ``text, good``; without both kinds of labels every text gets their average, or 0.5."""
        kinds = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
        self.words = self.model = None
        self.average = kinds.get(1, 0) / sum(kinds.values()) if kinds else 0.5
        if len(kinds) < 2:
            return
        some = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= (1 << 20) * LABELS / sum(kinds.values()))
        some = self.features(some).persist()
        # Of few documents a word must be in a tenth, and in two at least.
        least = min(LEAST_DOCUMENTS, max(2, some.count() // 10))
        known = some.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= least)
        self.words = None if known.isEmpty() else CountVectorizer(
            inputCol="words", outputCol="counts", vocabSize=WORDS, minDF=least, binary=True).fit(some)
        self.model = LogisticRegression(featuresCol="features", labelCol="good", regParam=0.002,
                                        elasticNetParam=1.0, maxIter=40).fit(
            self.vectors(some))
        some.unpersist()

    @staticmethod
    def features(docs: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        return docs.withColumn("text", text).withColumns({
            "words": F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")),
            **{f"layout{i}": c.cast("double") for i, c in enumerate(_layout("text"))}})

    def vectors(self, docs: DataFrame) -> DataFrame:
        columns = [f"layout{i}" for i in range(len(_layout("text")))]
        if self.words:
            docs, columns = self.words.transform(docs), [*columns, "counts"]
        return VectorAssembler(inputCols=columns, outputCol="features").transform(docs)

    def evidence(self, docs: DataFrame) -> DataFrame:
        """``row, evidence``: the probability that each ``text`` is good, by itself."""
        if not self.model:
            return docs.select("row", F.lit(self.average).alias("evidence"))
        found = self.model.transform(self.vectors(self.features(docs)))
        return found.select("row", vector_to_array("probability")[1].alias("evidence"))


def _logit(p) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, above: Column) -> float:
    """Documents that the average ``above`` each group counts for, from how far groups lie from it (method of moments)."""
    low, high = STRENGTH
    p, size = F.col("sum") / F.col("n"), F.col("n")
    r = groups.where("n > 1").agg(
        F.sum(size).alias("n"), F.count("*").alias("k"), F.sum(above * (1 - above) * size).alias("within"),
        F.sum(above * (1 - above)).alias("chance"), F.sum((p - above) ** 2 * size).alias("apart")).first()
    if not r["k"] or r["k"] < 2:
        return high
    between = (r["apart"] - r["chance"]) / r["n"]
    return min(high, max(low, r["within"] / r["n"] / between - 1)) if between > 0 else high


class SiteRecords:
    """What is written about every document once: its evidence, and the record of its site and section.

    ``evidence`` has ``row, id, site, section, evidence``, and ``known`` the
    labels ``id, good``.  The arguments are those of ``judge_quality``.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, site_col: str, section_col: str,
                 good: str, row: Column | None = None):
        self.folder = folder = work_folder(docs.sparkSession, "site_quality")
        self.known = known = labels.select(F.col(id_col).alias("id"), F.expr(good).cast("int").alias("good")).dropna().groupBy(
            "id").agg(F.min("good").alias("good"))
        labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id")
        model = QualityModel(labelled.select("text", "good"))

        # Every text is judged once; its site's record and its own score both start from what is written here.
        place = F.struct((F.struct("*") if row is None else row).alias("row"), F.col(id_col).alias("id"),
                         F.col(site_col).alias("site"), F.col(section_col).alias("section"))
        model.evidence(docs.select(place.alias("row"), F.col(text_col).alias("text"))).write.parquet(folder + "/evidence")
        self.evidence = docs.sparkSession.read.parquet(folder + "/evidence").select("row.*", "evidence")

        # Sites' sums are small tables, written so that Spark knows their size when it joins them.
        self.judged().groupBy("site", "section").agg(F.sum("outcome").alias("sum"), F.count("*").alias("n")).write.parquet(
            folder + "/sections")
        sections = docs.sparkSession.read.parquet(folder + "/sections")
        sites = sections.groupBy("site").agg(F.sum("sum").alias("site_sum"), F.sum("n").alias("site_n"))
        self.total = sites.agg(F.sum("site_sum") / F.sum("site_n")).first()[0] or 0.5
        sections.alias("a").join(sites.select(F.col("site").alias("s"), "site_sum", "site_n"), F.col("site").eqNullSafe(F.col("s"))).select(
            F.col("site").alias("of_site"), F.col("section").alias("of_section"), "sum", "n", "site_sum", "site_n",
        ).write.parquet(folder + "/scored")
        self.scored = docs.sparkSession.read.parquet(folder + "/scored")
        self.by_site = _strength(sites.select(F.col("site_sum").alias("sum"), F.col("site_n").alias("n")), F.lit(float(self.total)))
        self.by_section = _strength(self.scored, F.col("site_sum") / F.col("site_n"))

    def judged(self) -> DataFrame:
        """``evidence`` with each document's ``outcome``: its label, or else its evidence."""
        return self.evidence.join(self.known, "id", "left").withColumn(
            "outcome", F.coalesce(F.col("good").cast("double"), "evidence"))

    def beside(self, rows: DataFrame) -> DataFrame:
        """Add the sums of its site and section to each row."""
        return rows.join(self.scored, F.col("site").eqNullSafe(F.col("of_site"))
                         & F.col("section").eqNullSafe(F.col("of_section")), "left")

    def scores(self, outcome: str) -> tuple[Column, Column]:
        """The section's score and the document's; the document's own outcome is left out of both records."""
        others = lambda c: F.greatest(F.col(c) - F.col(outcome), F.lit(0.0))
        site_score = (others("site_sum") + self.by_site * self.total) / (F.col("site_n") - 1 + self.by_site)
        section_score = (others("sum") + self.by_section * site_score) / (F.col("n") - 1 + self.by_section)
        shifted = _logit(F.col("evidence")) + _logit(section_score) - _logit(F.lit(float(self.total)))
        return section_score, 1 / (1 + F.exp(-shifted))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", section_col: str = "lang", good: str = "quality = 1 AND toxic = 0",
                  lowest: float = LOWEST_SCORE, row: Column | None = None) -> DataFrame:
    """``row, evidence, site_score, score, kept``: a judgement of every document.

    ``row`` is a struct of what to carry along, by default all columns of
    ``docs``.  ``labels`` has the id column and
    those that the condition ``good`` names; labels with a null id or result
    aren't used, and of several for one document the worst counts.  A null
    text is judged as an empty one, and null sites or sections form groups of
    their own.  ``score`` is the classifier's evidence shifted by how much
    better or worse the document's section is than the corpus.
    """
    records = SiteRecords(docs, labels, id_col, text_col, site_col, section_col, good, row)
    section_score, score = records.scores("outcome")
    return records.beside(records.judged()).select(
        "row", "evidence", section_score.alias("site_score"), score.alias("score")).withColumn("kept", F.col("score") >= lowest)


def good_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              site_col: str = "source", section_col: str = "lang", good: str = "quality = 1 AND toxic = 0",
              lowest: float = LOWEST_SCORE) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, found without shuffling their texts.

    Joining labels to whole documents would send every text over the network.
    But a document's own label only decides how much is left out of its
    site's record, which seldom changes the verdict.  So the labelled documents
    whose verdict it does change are found first, without their texts, and
    only these few are joined.
    """
    records = SiteRecords(docs, labels, id_col, text_col, site_col, section_col, good)
    kept = lambda outcome: records.scores(outcome)[1] >= lowest
    # Rows alike in these columns have the same verdict.
    alike = ["id", "site", "section", "evidence"]
    labelled = records.evidence.select(*alike).join(records.known.withColumn("good", F.col("good").cast("double")), "id")
    records.beside(labelled).where(kept("good") != kept("evidence")).select(
        *[F.col(c).alias(f"changed_{c}") for c in alike]).distinct().write.parquet(records.folder + "/changed")
    changed = docs.sparkSession.read.parquet(records.folder + "/changed")
    same = [F.col(c).eqNullSafe(F.col(f"changed_{c}")) for c in alike]
    return records.beside(records.evidence).join(changed, same, "left").where(
        kept("evidence") != F.col("changed_id").isNotNull()).select("row.*")
