"""Jobs that train the category classifier, then apply, evaluate or explain it."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from shelfmark.columns import CATEGORY, CONTENT, ID, TITLE
from shelfmark.models.classifier import TextClassifier
from shelfmark.models.experiments import train_and_evaluate
from shelfmark.models.features import VOCAB_SIZE
from shelfmark.models.inspection import influential_tokens
from shelfmark.models.prediction_log import write_prediction_log
from shelfmark.models.stages import build_default_stages
from shelfmark.models.stored import MODEL_ID, add_model_version, copy_models
from shelfmark.models.training import MAX_ITERATIONS, TrainingSet, split_corpus
from shelfmark.operators.cleaning import clean_articles
from shelfmark.operators.evaluation import confusion_by_name
from shelfmark.operators.sampling import store_split, get_train_test_sets
from shelfmark.plans import inputs
from shelfmark.sources.storage import new_shared_path, store
from shelfmark.sources.tables import read_parquet, read_table, table_path, write_table


def _build_training_set(
    spark: SparkSession,
    data_dir: str,
    examples: DataFrame,
    label_col: str = CATEGORY,
    vocab_size: int = VOCAB_SIZE,
) -> TrainingSet:
    train, _ = get_train_test_sets(examples)
    stop_words = inputs.model_stop_list(spark, data_dir)
    return TrainingSet.learn(
        train, stop_words, label_col=label_col, vocab_size=vocab_size
    )


def _build_full_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    examples = store(inputs.examples(spark, data_dir), "examples")
    return TrainingSet.learn(examples, inputs.model_stop_list(spark, data_dir))


def _train_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    return _build_training_set(
        spark, data_dir, inputs.split_examples(spark, data_dir)
    ).fit()


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    vocab_size: int = VOCAB_SIZE,
    label_col: str = CATEGORY,
) -> DataFrame:
    """Train on 80% of the clean corpus and score every article."""
    raw_articles = read_parquet(spark, table_path(data_dir, "articles"))
    examples = split_corpus(raw_articles, label_col=label_col)
    model = _build_training_set(spark, data_dir, examples, label_col, vocab_size).fit()
    return model.predict(examples).select(
        ID, label_col, "split", "predicted", "probability"
    )


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and report accuracy and weighted precision, recall and F1 on the test set."""
    examples = inputs.split_examples(spark, data_dir)
    _, metrics = train_and_evaluate(examples, inputs.model_stop_list(spark, data_dir))
    return metrics


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the test set confusion matrix over all corpus categories."""
    examples = inputs.split_examples(spark, data_dir)
    model = _build_training_set(spark, data_dir, examples).fit()
    _, test = get_train_test_sets(examples)
    return confusion_by_name(model.predict(test), examples)


def explain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its 20 most influential tokens."""
    return influential_tokens(_train_model(spark, data_dir).term_table(spark))


def categorize_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then load it to predict the category of each submission."""
    output_dir = new_shared_path(spark, "categorized")
    _train_model(spark, data_dir).save(f"{output_dir}/model")
    predictions = TextClassifier.load(f"{output_dir}/model").categorize(
        inputs.submissions(spark, data_dir)
    )
    return write_table(
        predictions.select("submission_id", TITLE, "predicted", "probability"),
        f"{output_dir}/articles",
    )


def swap_classifier_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap TF-IDF and naive Bayes into the default pipeline and categorize the submissions."""
    default_stages = build_default_stages(inputs.model_stop_list(spark, data_dir))
    naive_bayes_stages = default_stages.replace("scaling", IDF()).replace(
        "model", NaiveBayes()
    )
    model = naive_bayes_stages.fit(store(inputs.examples(spark, data_dir), "examples"))
    predictions = model.categorize(inputs.submissions(spark, data_dir))
    return predictions.select("submission_id", "prediction", "predicted", "probability")


def register_trained_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train a model, register it as the latest version and return its terms.

    The model tables are stored in ``model_dir``, which the scoring jobs also accept. It defaults to
    a new shared folder, whose path is logged. A new folder is seeded with the models in ``data_dir``.
    """
    model_dir = model_dir or new_shared_path(spark, "models")
    copy_models(spark, data_dir, model_dir)
    version = add_model_version(spark, model_dir, _train_model(spark, data_dir))
    return read_table(spark, model_dir, "model_terms").filter(col(MODEL_ID) == version)


def log_held_out_predictions(
    spark: SparkSession, data_dir: str, *, model_id: int = 0, log_dir: str | None = None
) -> DataFrame:
    """Train a model and log the test set's label indices and scores under ``model_id``.

    ``log_dir`` defaults to a new shared folder and can be used as the monitoring jobs' ``data_dir``.
    """
    examples = inputs.split_examples(spark, data_dir)
    model = _build_training_set(spark, data_dir, examples).fit()
    _, test = get_train_test_sets(examples)
    predictions = model.with_labels(model.predict(test).drop(CONTENT)).select(
        ID,
        CATEGORY,
        "label",
        "prediction",
        "predicted",
        "raw_prediction",
        "probabilities",
    )
    predictions = store(predictions, "held-out")
    write_prediction_log(
        predictions, model_id, log_dir or new_shared_path(spark, "log")
    )
    return predictions


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss history on all clean articles to check convergence within 100 iterations."""
    return (
        _build_full_training_set(spark, data_dir)
        .fit()
        .loss_table(spark, MAX_ITERATIONS)
    )


def fit_penalized_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized model to convergence on all clean articles and return its coefficients."""
    return (
        _build_full_training_set(spark, data_dir)
        .fit_to_optimum(penalty=0.1)
        .coefficient_table(spark)
    )


def two_class_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "medicine",
    other: str = "research",
) -> DataFrame:
    """Train a binary classifier to distinguish two easily confused categories."""
    binary_examples = inputs.examples(spark, data_dir).filter(
        col(CATEGORY).isin(target, other)
    )
    examples = store_split(binary_examples)
    model = _build_training_set(spark, data_dir, examples).fit(binary=True)
    has_target_label = target in model.labels
    target_probability = (
        get("probabilities", model.labels.index(target))
        if has_target_label
        else lit(0.0)
    )
    return model.predict(examples).select(
        ID,
        CATEGORY,
        "split",
        target_probability.alias(f"{target}_probability"),
        when(target_probability > 0.5, target).otherwise(other).alias("predicted"),
    )


def classify_any_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "documents",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Clean, split, train on and score any labelled text table, given its column names."""
    raw_documents = read_parquet(spark, table_path(data_dir, table)).select(
        id_col, label_col, col(text_col).alias(CONTENT)
    )
    clean_documents = clean_articles(
        raw_documents, id_col=id_col, text_col=CONTENT, required=[CONTENT, label_col]
    )
    examples = store_split(clean_documents, id_col=id_col)
    model = _build_training_set(spark, data_dir, examples, label_col=label_col).fit()
    return model.predict(examples).select(
        id_col, label_col, "split", "predicted", "probability"
    )
