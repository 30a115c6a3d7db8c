"""Feature extraction queries that convert texts to TF-IDF terms and subword ids."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.jobs import transformers
from labelmill.names import KEY, TRAIN
from labelmill.operators import sketches, vocabulary
from labelmill.operators.filters import filter_splits
from labelmill.plans.side_tables import load_default_cleaner, load_subword_encoder
from labelmill.runtime import unique_folder_path
from labelmill.sources.tables import read_table, read_texts


def _read_train_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_splits(read_texts(spark, sf_dir, "examples"), TRAIN)


def ngram_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 10,000 most frequent training unigrams and bigrams, with their IDF."""
    return vocabulary.top_terms(_read_train_split(spark, sf_dir))


def tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute normalised TF-IDF weights for all texts using the training vocabulary."""
    examples = read_texts(spark, sf_dir, "examples")
    return vocabulary.term_weights(
        examples, vocabulary.Vocabulary.fit(filter_splits(examples, TRAIN))
    )


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training vocabulary's coverage of each split."""
    examples = read_texts(spark, sf_dir, "examples")
    train_vocabulary = vocabulary.Vocabulary.fit(filter_splits(examples, TRAIN))
    return vocabulary.vocabulary_coverage(examples, train_vocabulary)


def approx_distinct_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams per split to size the feature space."""
    return sketches.approx_distinct_terms(read_texts(spark, sf_dir, "examples"))


def approx_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 1,000 most frequent training terms, with count error within 1e-5 of total occurrences."""
    return sketches.approx_top_terms(_read_train_split(spark, sf_dir))


def subword_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each raw text as 64 subword ids with an attention mask."""
    encoded = load_subword_encoder(spark, sf_dir).encode(
        read_texts(spark, sf_dir, "examples")
    )
    return encoded.select(KEY, "n_tokens", "input_ids", "attention_mask")


def token_length_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile subword counts and unknown words per split."""
    return load_subword_encoder(spark, sf_dir).length_profile(
        read_texts(spark, sf_dir, "examples")
    )


def truncation_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare truncation and padding for six sequence lengths on the cleaned training texts."""
    cleaned = load_default_cleaner(spark, sf_dir).clean(
        _read_train_split(spark, sf_dir)
    )
    return load_subword_encoder(spark, sf_dir).truncation_tradeoff(cleaned)


def transformer_inputs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned examples by split as token ids, attention masks and label ids for fine-tuning."""
    return transformers.write_inputs(
        read_texts(spark, sf_dir, "examples"),
        load_subword_encoder(spark, sf_dir),
        read_table(spark, sf_dir, "label_names"),
        output or unique_folder_path(spark, "transformer-inputs"),
        load_default_cleaner(spark, sf_dir),
    )
