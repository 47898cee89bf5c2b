"""Corpus and classifier queries over ``<data_dir>/reviews.parquet``.

Training always uses split 'train' and evaluation split 'test'; classes are
the labels present in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import text as X
from shelfwise.operators import approx as A
from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.operators import evaluation as E
from shelfwise.operators import logistic, model_search
from shelfwise.operators import tfidf_nb as TF
from shelfwise.sources import tables as S


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.reviews(spark, data_dir)


def _splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    reviews = _reviews(spark, data_dir)
    return C.with_split(reviews, C.TRAIN), C.with_split(reviews, C.TEST)


# ---------------------------------------------------------------- text

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with ',', '.', '-' turned into spaces and lower-cased."""
    return C.normalized(_reviews(spark, data_dir))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised reviews split on runs of Unicode whitespace."""
    return C.whitespace_tokens(_reviews(spark, data_dir)).select("doc_id", "tokens")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised reviews split at every single space."""
    return C.space_tokens(_reviews(spark, data_dir)).select("doc_id", "tokens")


def tokens_len3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of exactly three code points."""
    return C.tokens_len3(_reviews(spark, data_dir))


def tokens_min3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space tokens of at least three code points."""
    return C.tokens_min3(_reviews(spark, data_dir))


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its position."""
    return C.token_occurrences(_reviews(spark, data_dir))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of words of every review."""
    return C.document_term_counts(_reviews(spark, data_dir)).select("doc_id", "term", "tf")


def corpus_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per split and label, empty ones counted apart."""
    return C.corpus_class_counts(_reviews(spark, data_dir))


# ---------------------------------------------------------------- statistics

def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training occurrences of each word (at least 3 code points) per label."""
    train, _ = _splits(spark, data_dir)
    return C.class_term_counts(train, 3)


def class_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: tokens and distinct words under both length rules."""
    train, _ = _splits(spark, data_dir)
    return C.class_token_stats(train)


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training reviews per label."""
    train, _ = _splits(spark, data_dir)
    return C.class_priors(train)


def class_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent training words of each label."""
    train, _ = _splits(spark, data_dir)
    return C.class_top_terms(train, k)


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and collection frequency of each training word."""
    train, _ = _splits(spark, data_dir)
    return C.term_document_frequency(train)


def approx_distinct_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training reviews and estimated distinct words per label."""
    train, _ = _splits(spark, data_dir)
    toks = C.whitespace_tokens(train)
    terms = toks.select("label", F.explode(X.keep_length("tokens", 3)).alias("term"))
    docs = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    return docs.join(A.approx_distinct_terms(terms), "label", "left").select(
        "label", "n_docs", F.coalesce(F.col("est_terms"), F.lit(0.0)).alias("est_terms")
    )


# ---------------------------------------------------------------- word-count model

def term_likelihoods_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-class word-count model's smoothed word probabilities."""
    train, _ = _splits(spark, data_dir)
    return NB.term_likelihoods_per_class(train)


def term_likelihoods_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The textbook word-count model's smoothed word probabilities."""
    train, _ = _splits(spark, data_dir)
    return NB.term_likelihoods_standard(train)


def _count_scores(spark: SparkSession, data_dir: str, profile: NB.Profile) -> DataFrame:
    train, test = _splits(spark, data_dir)
    return NB.scores(train, test, profile).select("doc_id", "label_class", "score")


def _count_predictions(spark: SparkSession, data_dir: str, profile: NB.Profile) -> DataFrame:
    train, test = _splits(spark, data_dir)
    return NB.predictions(train, test, profile)


def count_nb_scores_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review scores under the per-class word-count model."""
    return _count_scores(spark, data_dir, NB.PER_CLASS)


def count_nb_scores_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review scores under the textbook word-count model."""
    return _count_scores(spark, data_dir, NB.STANDARD)


def count_nb_predict_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review predictions under the per-class word-count model."""
    return _count_predictions(spark, data_dir, NB.PER_CLASS)


def count_nb_predict_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review predictions under the textbook word-count model."""
    return _count_predictions(spark, data_dir, NB.STANDARD)


def count_nb_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the per-class word-count model on the test reviews."""
    return E.accuracy(_count_predictions(spark, data_dir, NB.PER_CLASS))


def count_nb_standard_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the textbook word-count model on the test reviews."""
    return E.accuracy(_count_predictions(spark, data_dir, NB.STANDARD))


def class_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true label: test reviews and errors of the per-class word-count model."""
    return E.class_error_counts(_count_predictions(spark, data_dir, NB.PER_CLASS))


def confusion_counts_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the textbook word-count model."""
    return E.confusion_counts(_count_predictions(spark, data_dir, NB.STANDARD))


# ---------------------------------------------------------------- TF-IDF model

def term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TF-IDF token with its hashed bucket and bucket sharing."""
    return TF.term_buckets(_reviews(spark, data_dir))


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term frequencies of every review."""
    return TF.hashing_tf(_reviews(spark, data_dir)).select("doc_id", "bucket", "tf")


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency per bucket over the training reviews."""
    train, _ = _splits(spark, data_dir)
    return TF.idf_fit(train)


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of every review with the training idf."""
    reviews = _reviews(spark, data_dir)
    idf = TF.idf_fit(C.with_split(reviews, C.TRAIN))
    return TF.tfidf_transform(TF.hashing_tf(reviews), idf).select("doc_id", "bucket", "weight")


def tfidf_nb_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: documents, smoothed log prior, total weight, empty-bucket weight."""
    train, _ = _splits(spark, data_dir)
    return TF.TfidfModel(train).class_stats


def tfidf_nb_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and training bucket: summed weight and smoothed log weight."""
    train, _ = _splits(spark, data_dir)
    return TF.TfidfModel(train).feature_weights()


def tfidf_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review scores under the TF-IDF model."""
    train, test = _splits(spark, data_dir)
    return TF.TfidfModel(train).scores(test).select("doc_id", "label_class", "score")


def tfidf_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review predictions under the TF-IDF model."""
    train, test = _splits(spark, data_dir)
    return TF.TfidfModel(train).predictions(test)


def tfidf_nb_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the TF-IDF model on the test reviews."""
    train, test = _splits(spark, data_dir)
    return E.accuracy(TF.TfidfModel(train).predictions(test))


def tfidf_nb_training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the TF-IDF model on its own training reviews (resubstitution)."""
    train, _ = _splits(spark, data_dir)
    return E.accuracy(TF.TfidfModel(train).predictions(train), count_name="n_docs")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count and the TF-IDF classifier on the same test reviews."""
    train, test = _splits(spark, data_dir)
    return E.paired_comparison(NB.predictions(train, test, NB.STANDARD), TF.TfidfModel(train).predictions(test), "count", "tfidf")


def review_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words that pushed each test review most towards its predicted class."""
    return NB.explanations(*_splits(spark, data_dir))


def logistic_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the TF-IDF features: objective, and accuracy on test reviews."""
    return logistic.train_eval(*_splits(spark, data_dir))


def count_nb_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count model's smoothing by cross-validation, and the best one's test accuracy."""
    return model_search.smoothing_search(*_splits(spark, data_dir))


def tfidf_nb_library_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF classifier through pyspark.ml, fitted on train, scored on test.

    The table is read as stored, not spread: every concurrent task of the
    library's IDF and Naive Bayes fits holds dense 2^20-wide aggregation
    arrays, so more partitions than the input has only add memory.
    """
    reviews = S.reviews(spark, data_dir)
    return TF.library_pipeline_eval(C.with_split(reviews, C.TRAIN), C.with_split(reviews, C.TEST))


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what the queries above return, over a view named
# reviews. They follow the model formulas term by term (no algebraic
# shortcuts), so they check the scorer's rearranged sums independently.

_NORM = "lower(translate(text, ',.-', '   '))"
_WS = f"list_filter(regexp_split_to_array({_NORM}, '{X.WHITESPACE_RUN}'), lambda t: t <> '')"
_SP = f"string_split({_NORM}, ' ')"
_WS_MIN3 = f"list_filter({_WS}, lambda t: length(t) >= 3)"
_WS_LEN3 = f"list_filter({_WS}, lambda t: length(t) = 3)"
_SP_MIN3 = f"list_filter({_SP}, lambda t: length(t) >= 3)"


def _bucket(term: str) -> str:
    return f"CAST((('0x' || substr(md5({term}), 1, 8))::BIGINT % {X.NUM_BUCKETS}) AS INTEGER)"


NORMALIZE_TEXT_SQL = f"SELECT doc_id, {_NORM} AS norm_text FROM reviews"

TOKENIZE_WHITESPACE_SQL = f"SELECT doc_id, {_WS} AS tokens FROM reviews"

TOKENIZE_SPACE_SQL = f"SELECT doc_id, {_SP} AS tokens FROM reviews"

TOKENS_LEN3_SQL = f"SELECT doc_id, {_WS_LEN3} AS tokens FROM reviews"

TOKENS_MIN3_SQL = f"SELECT doc_id, {_SP_MIN3} AS tokens FROM reviews"

TOKEN_OCCURRENCES_SQL = f"""
WITH t AS (SELECT doc_id, {_WS} AS tokens FROM reviews)
SELECT doc_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token
FROM t"""

DOCUMENT_TERM_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_WS}) AS term FROM reviews)
SELECT doc_id, term, count(*) AS tf FROM t GROUP BY doc_id, term"""

CORPUS_CLASS_COUNTS_SQL = f"""
WITH g AS (
  SELECT split, label, count(*) AS n_reviews,
         count(*) FILTER (WHERE len(list_filter(regexp_split_to_array(translate(text, ',.-', '   '),
                                 '{X.WHITESPACE_RUN}'), lambda t: t <> '')) = 0) AS n_empty
  FROM reviews GROUP BY split, label)
SELECT split, label, n_reviews, n_empty, n_reviews / sum(n_reviews) OVER (PARTITION BY split) AS share
FROM g"""

_TRAIN_MIN3_COUNTS = f"""
  t AS (SELECT label, unnest({_WS_MIN3}) AS term FROM reviews WHERE split = 'train'),
  c AS (SELECT label, term, count(*) AS n FROM t GROUP BY label, term)"""

CLASS_TERM_COUNTS_SQL = f"WITH {_TRAIN_MIN3_COUNTS} SELECT label, term, n FROM c"

CLASS_TOKEN_STATS_SQL = f"""
WITH {_TRAIN_MIN3_COUNTS},
  s AS (SELECT label,
               sum(n) FILTER (WHERE length(term) = 3) AS a,
               count(*) FILTER (WHERE length(term) = 3) AS b,
               sum(n) AS c2, count(*) AS d
        FROM c GROUP BY label),
  labels AS (SELECT DISTINCT label FROM reviews WHERE split = 'train'),
  v AS (SELECT count(DISTINCT term) AS v FROM t)
SELECT labels.label,
       CAST(coalesce(s.a, 0) AS BIGINT) AS n_tokens_len3,
       CAST(coalesce(s.b, 0) AS BIGINT) AS n_terms_len3,
       CAST(coalesce(s.c2, 0) AS BIGINT) AS n_tokens_min3,
       CAST(coalesce(s.d, 0) AS BIGINT) AS n_terms_min3,
       CAST(v.v AS BIGINT) AS n_vocab_min3
FROM labels LEFT JOIN s ON labels.label = s.label CROSS JOIN v"""

CLASS_PRIORS_SQL = """
WITH g AS (SELECT label, count(*) AS n_docs FROM reviews WHERE split = 'train' GROUP BY label)
SELECT label, n_docs,
       n_docs / sum(n_docs) OVER () AS prior,
       ln(n_docs / sum(n_docs) OVER ()) AS log_prior,
       ln((n_docs + 1) / (sum(n_docs) OVER () + count(*) OVER ())) AS smoothed_log_prior
FROM g"""

CLASS_TOP_TERMS_SQL = f"""
WITH {_TRAIN_MIN3_COUNTS}
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c QUALIFY rank <= 20"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_WS_MIN3}) AS term FROM reviews WHERE split = 'train')
SELECT term, count(DISTINCT doc_id) AS df, count(*) AS cf FROM t GROUP BY term"""

# the per-class word-count model: exactly-3 training tokens, per-class vocabulary
_PER_CLASS_MODEL = f"""
  t3 AS (SELECT label, unnest({_WS_LEN3}) AS term FROM reviews WHERE split = 'train'),
  c3 AS (SELECT label, term, count(*) AS n FROM t3 GROUP BY label, term),
  labels AS (SELECT label, count(*) AS n_docs FROM reviews WHERE split = 'train' GROUP BY label),
  priors AS (SELECT label, n_docs / sum(n_docs) OVER () AS prior FROM labels),
  tot AS (SELECT labels.label, coalesce(sum(c3.n), 0) AS big_n, count(c3.term) AS big_v
          FROM labels LEFT JOIN c3 ON labels.label = c3.label GROUP BY labels.label),
  seen AS (SELECT c3.label, c3.term, c3.n, (c3.n + 1) / (tot.big_n + tot.big_v + 1) AS p
           FROM c3 JOIN tot ON c3.label = tot.label),
  unseen AS (SELECT label, 1 / (big_n + big_v + 1) AS p FROM tot)"""

TERM_LIKELIHOODS_PER_CLASS_SQL = f"""
WITH {_PER_CLASS_MODEL}
SELECT label, term, n, p, ln(p) AS log_p FROM seen
UNION ALL
SELECT label, CAST(NULL AS VARCHAR), 0, p, ln(p) FROM unseen"""

# the textbook model: at-least-3 training tokens, one shared vocabulary
_STANDARD_MODEL = f"""
  {_TRAIN_MIN3_COUNTS},
  labels AS (SELECT label, count(*) AS n_docs FROM reviews WHERE split = 'train' GROUP BY label),
  priors AS (SELECT label, ln(n_docs / sum(n_docs) OVER ()) AS log_prior FROM labels),
  vocab AS (SELECT DISTINCT term FROM c),
  vsize AS (SELECT count(*) AS v FROM vocab),
  tot AS (SELECT labels.label, coalesce(sum(c.n), 0) AS big_n
          FROM labels LEFT JOIN c ON labels.label = c.label GROUP BY labels.label),
  model AS (SELECT tot.label, vocab.term, coalesce(c.n, 0) AS n,
                   (coalesce(c.n, 0) + 1) / (tot.big_n + vsize.v) AS p
            FROM tot CROSS JOIN vocab CROSS JOIN vsize
            LEFT JOIN c ON c.label = tot.label AND c.term = vocab.term)"""

TERM_LIKELIHOODS_STANDARD_SQL = f"""
WITH {_STANDARD_MODEL}
SELECT label, term, n, p, ln(p) AS log_p FROM model"""


def _docs(split_filter: str) -> str:
    return f"""
  docs AS (SELECT doc_id, label, {_WS} AS tokens FROM reviews {split_filter}),
  bag AS (SELECT doc_id, term, count(*) AS tf
          FROM (SELECT doc_id, unnest(tokens) AS term FROM docs) GROUP BY doc_id, term)"""


_PER_CLASS_SCORES = f"""
WITH {_PER_CLASS_MODEL}, {_docs("WHERE split = 'test'")},
  contrib AS (
    SELECT bag.doc_id, priors.label AS label_class, sum(bag.tf * ln(coalesce(seen.p, unseen.p))) AS s
    FROM bag CROSS JOIN priors
    JOIN unseen ON unseen.label = priors.label
    LEFT JOIN seen ON seen.label = priors.label AND seen.term = bag.term
    GROUP BY bag.doc_id, priors.label),
  scores AS (
    SELECT docs.doc_id, docs.label, priors.label AS label_class, priors.prior + coalesce(contrib.s, 0) AS score
    FROM docs CROSS JOIN priors
    LEFT JOIN contrib ON contrib.doc_id = docs.doc_id AND contrib.label_class = priors.label)"""


def standard_scores_sql(split_filter: str) -> str:
    return f"""
WITH {_STANDARD_MODEL}, {_docs(split_filter)},
  contrib AS (
    SELECT bag.doc_id, model.label AS label_class, sum(bag.tf * ln(model.p)) AS s
    FROM bag JOIN model ON model.term = bag.term
    GROUP BY bag.doc_id, model.label),
  scores AS (
    SELECT docs.doc_id, docs.label, priors.label AS label_class, priors.log_prior + coalesce(contrib.s, 0) AS score
    FROM docs CROSS JOIN priors
    LEFT JOIN contrib ON contrib.doc_id = docs.doc_id AND contrib.label_class = priors.label)"""


_STANDARD_SCORES = standard_scores_sql("WHERE split = 'test'")

PREDICTIONS_CTE = """,
  predictions AS (
    SELECT doc_id, label, label_class AS prediction, label_class = label AS correct
    FROM scores QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label_class) = 1)"""

_ACCURACY = """
SELECT count(*) AS n_test, count(*) FILTER (WHERE correct) AS n_correct,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM predictions"""

COUNT_NB_SCORES_PER_CLASS_SQL = _PER_CLASS_SCORES + " SELECT doc_id, label_class, score FROM scores"
COUNT_NB_SCORES_STANDARD_SQL = _STANDARD_SCORES + " SELECT doc_id, label_class, score FROM scores"
COUNT_NB_PREDICT_PER_CLASS_SQL = _PER_CLASS_SCORES + PREDICTIONS_CTE + " SELECT * FROM predictions"
COUNT_NB_PREDICT_STANDARD_SQL = _STANDARD_SCORES + PREDICTIONS_CTE + " SELECT * FROM predictions"
COUNT_NB_TRAIN_EVAL_SQL = _PER_CLASS_SCORES + PREDICTIONS_CTE + _ACCURACY
COUNT_NB_STANDARD_TRAIN_EVAL_SQL = _STANDARD_SCORES + PREDICTIONS_CTE + _ACCURACY
CLASS_ERROR_COUNTS_SQL = _PER_CLASS_SCORES + PREDICTIONS_CTE + """
SELECT label, count(*) AS n_docs, count(*) FILTER (WHERE NOT correct) AS n_wrong
FROM predictions GROUP BY label"""
CONFUSION_COUNTS_STANDARD_SQL = _STANDARD_SCORES + PREDICTIONS_CTE + """
SELECT label, prediction, count(*) AS n FROM predictions GROUP BY label, prediction"""

# the TF-IDF model
_TF_ALL = f"""
  toks AS (SELECT doc_id, split, label, unnest({_SP_MIN3}) AS term FROM reviews),
  tf AS (SELECT doc_id, split, label, {_bucket("term")} AS bucket, count(*) AS tf
         FROM toks GROUP BY doc_id, split, label, bucket)"""

_TFIDF_MODEL = f"""
  {_TF_ALL},
  m AS (SELECT count(*) AS m FROM reviews WHERE split = 'train'),
  idf AS (SELECT bucket, count(*) AS df,
                 CASE WHEN count(*) >= 2 THEN ln((min(m.m) + 1) / (count(*) + 1)) ELSE 0 END AS idf
          FROM tf CROSS JOIN m WHERE split = 'train' GROUP BY bucket),
  x AS (SELECT tf.doc_id, tf.split, tf.label, tf.bucket, tf.tf * coalesce(idf.idf, 0) AS weight
        FROM tf LEFT JOIN idf ON tf.bucket = idf.bucket),
  labels AS (SELECT label, count(*) AS n_docs FROM reviews WHERE split = 'train' GROUP BY label),
  totals AS (SELECT labels.label, labels.n_docs, coalesce(sum(x.weight), 0) AS total_weight
             FROM labels LEFT JOIN x ON x.label = labels.label AND x.split = 'train'
             GROUP BY labels.label, labels.n_docs),
  stats AS (SELECT label, n_docs,
                   ln((n_docs + 1) / (sum(n_docs) OVER () + count(*) OVER ())) AS log_prior,
                   total_weight, ln(1 / (total_weight + {X.NUM_BUCKETS})) AS log_theta_empty
            FROM totals),
  s AS (SELECT label, bucket, sum(weight) AS s FROM x WHERE split = 'train' GROUP BY label, bucket),
  fw AS (SELECT stats.label, idf.bucket, coalesce(s.s, 0) AS s,
                ln((coalesce(s.s, 0) + 1) / (stats.total_weight + {X.NUM_BUCKETS})) AS theta
         FROM stats CROSS JOIN idf LEFT JOIN s ON s.label = stats.label AND s.bucket = idf.bucket)"""


def _tfidf_scores(split: str) -> str:
    return f"""
WITH {_TFIDF_MODEL},
  contrib AS (SELECT x.doc_id, fw.label AS label_class, sum(x.weight * fw.theta) AS sc
              FROM x JOIN fw ON fw.bucket = x.bucket WHERE x.split = '{split}'
              GROUP BY x.doc_id, fw.label),
  scores AS (SELECT r.doc_id, r.label, stats.label AS label_class, stats.log_prior + coalesce(contrib.sc, 0) AS score
             FROM reviews r CROSS JOIN stats
             LEFT JOIN contrib ON contrib.doc_id = r.doc_id AND contrib.label_class = stats.label
             WHERE r.split = '{split}')"""


TERM_BUCKETS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest({_SP_MIN3}) AS term FROM reviews),
     b AS (SELECT term, {_bucket("term")} AS bucket FROM t)
SELECT term, bucket, count(*) OVER (PARTITION BY bucket) AS n_terms_in_bucket FROM b"""

HASHING_TF_SQL = f"WITH {_TF_ALL} SELECT doc_id, bucket, tf FROM tf"
IDF_FIT_SQL = f"WITH {_TFIDF_MODEL} SELECT bucket, df, idf FROM idf"
TFIDF_TRANSFORM_SQL = f"WITH {_TFIDF_MODEL} SELECT doc_id, bucket, weight FROM x"
TFIDF_NB_CLASS_STATS_SQL = f"WITH {_TFIDF_MODEL} SELECT * FROM stats"
TFIDF_NB_FEATURE_WEIGHTS_SQL = f"WITH {_TFIDF_MODEL} SELECT label, bucket, s, theta FROM fw"
TFIDF_NB_SCORES_SQL = _tfidf_scores("test") + " SELECT doc_id, label_class, score FROM scores"
TFIDF_NB_PREDICT_SQL = _tfidf_scores("test") + PREDICTIONS_CTE + " SELECT * FROM predictions"
TFIDF_NB_TRAIN_EVAL_SQL = _tfidf_scores("test") + PREDICTIONS_CTE + _ACCURACY
TFIDF_NB_TRAINING_ACCURACY_SQL = _tfidf_scores("train") + PREDICTIONS_CTE + """
SELECT count(*) AS n_docs, count(*) FILTER (WHERE correct) AS n_correct,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM predictions"""
