"""Linear class scoring shared by the word-count and TF-IDF classifiers.

A model is two tables:

* ``weights`` (label_class, term, w): a weight per (class, term) pair;
* ``classes`` (label_class, bias, default_w): per class a constant and the
  weight of any term the weights table does not list for that class.

For a document d with bag (term, tf) and total mass T_d = sum of tf,

    score(d, c) = bias_c + T_d * default_w_c
                         + sum over listed terms of tf * (w(term, c) - default_w_c)

which equals bias_c plus, for every term of d, tf times its listed weight or
the default. The three parts are rows of one table summed by a single
aggregation per (document, class): one bias row per document and class, one
mass row per document and class (only for models whose default is not zero)
and one row per listed (document term, class) pair, so only pairs the model
lists are joined and the work is linear in the document bags. Classes are
attached by exploding a one-row scalar subquery that holds the class table
as an array; its size is the number of classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import hot_keys, salted_join


def class_array(classes: DataFrame) -> Column:
    """The whole (small) class table as a sorted array, via a scalar subquery."""
    return classes.select(F.sort_array(F.collect_list(F.struct(*classes.columns)))).scalar()


def score_documents(docs: DataFrame, doc_terms: DataFrame, weights: DataFrame,
                    classes: DataFrame, hot_terms: DataFrame | None = None,
                    use_default: bool = True) -> DataFrame:
    """Score every document under every class.

    docs: (doc_id, label); doc_terms: (doc_id, term, tf);
    weights: (label_class, term, w); classes: (label_class, bias, default_w).
    Returns (doc_id, label, label_class, score); documents without terms get
    one row per class with their bias. ``use_default`` false says every
    default_w is 0, which skips the mass rows. ``hot_terms`` (a small table
    of very frequent terms) salts the bag-to-weights join so a common word's
    bag rows spread over many tasks.
    """
    per_class = class_array(classes)
    no_label = F.lit(None).cast("double").alias("label")
    bias_rows = docs.select("doc_id", "label", F.explode(per_class).alias("c")).select(
        "doc_id", "label", F.col("c.label_class").alias("label_class"), F.col("c.bias").alias("v"))
    parts = [bias_rows]
    bags = doc_terms.select("doc_id", "term", "tf")
    if use_default:
        mass = bags.groupBy("doc_id").agg(F.sum("tf").alias("mass"))
        parts.append(mass.select("doc_id", "mass", F.explode(per_class).alias("c")).select(
            "doc_id", no_label, F.col("c.label_class").alias("label_class"),
            (F.col("mass") * F.col("c.default_w")).alias("v")))
    defaults = F.broadcast(classes.select("label_class", "default_w"))
    listed = weights.select("label_class", "term", "w").join(defaults, "label_class").select(
        "label_class", "term", (F.col("w") - F.col("default_w")).alias("dw"))
    if hot_terms is None:
        pairs = bags.join(listed, "term", "inner")
    else:
        pairs = salted_join(bags, listed, "term", ["doc_id"], hot=hot_terms)
    parts.append(pairs.select("doc_id", no_label, "label_class", (F.col("tf") * F.col("dw")).alias("v")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    scored = rows.groupBy("doc_id", "label_class").agg(
        F.max("label").alias("label"), F.sum("v").alias("score"))
    return scored.select("doc_id", "label", "label_class", "score")


def predict(scores: DataFrame) -> DataFrame:
    """Highest-scoring class per document; equal scores go to the lowest class."""
    best = F.max_by("label_class", F.struct(F.col("score"), -F.col("label_class")))
    return scores.groupBy("doc_id", "label").agg(best.alias("prediction")).select(
        "doc_id", "label", "prediction", (F.col("prediction") == F.col("label")).alias("correct")
    )


def frequent_terms(term_mass: DataFrame) -> DataFrame:
    """The hot terms of (term, mass) rows with their share of all mass, for ``score_documents``."""
    return hot_keys(term_mass, ["term"], "mass")
