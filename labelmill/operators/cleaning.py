"""Text cleaning: five normalization steps, followed by validation of each row's cleaned length."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions import text as steps
from labelmill.functions.contractions import repair_contractions
from labelmill.functions.expressions import column_named, evaluate_once, let
from labelmill.functions.rules import RegexRule
from labelmill.names import TEXT
from labelmill.operators.filters import MAX_LENGTH, MIN_LENGTH, coerced_text
from labelmill.operators.lexicon import ENGLISH_CONTRACTIONS, InlineLexicon, Lexicon
from labelmill.operators.rules import apply_rules
from labelmill.runtime import checkpoint_dataframe

TEXT_STEPS = (
    "repair_contractions",
    "expand_contractions",
    "lowercase",
    "squeeze_whitespace",
    "tidy_punctuation",
)

OK = "ok"
EMPTY = "empty"
TOO_SHORT = "too_short"
TOO_LONG = "too_long"
REJECTION_STATUSES = (EMPTY, TOO_SHORT, TOO_LONG)


@dataclass(frozen=True)
class Cleaner:
    """Applies the same cleaning to training and inference texts to avoid training-serving skew.

    The steps are listed in ``TEXT_STEPS``. ``rules``, if given, replace the default contraction repairs.
    With a lexicon of typical size, every method runs as one narrow stage with no Python UDFs.
    """

    contractions: Lexicon = ENGLISH_CONTRACTIONS
    rules: Sequence[RegexRule] | None = None
    min_len: int = MIN_LENGTH
    max_len: int = MAX_LENGTH

    def normalize(
        self, df: DataFrame, text_col: str = TEXT, output_col: str | None = None
    ) -> DataFrame:
        """Normalize every text, overwriting ``text_col`` by default. Nulls are treated as empty."""
        output_col = output_col or text_col
        df = self._repair(df, coerced_text(df, text_col), output_col)
        return self.contractions.replace(
            df, column_named(output_col), output_col, then=_normalize_expanded_text
        )

    def status(self, length: Column) -> Column:
        """Return the status for a cleaned length. Empty text is rejected regardless of the bounds."""
        return (
            F.when(length == 0, EMPTY)
            .when(length < self.min_len, TOO_SHORT)
            .when(length > self.max_len, TOO_LONG)
            .otherwise(OK)
        )

    def accepts(self, text: Column) -> Column:
        """Return whether a cleaned text is non-empty and within the length bounds."""
        return F.length(text).between(max(self.min_len, 1), self.max_len)

    def clean(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Clean the text column and drop invalid rows. Other columns pass through."""
        return self.normalize(df, text_col).where(self.accepts(column_named(text_col)))

    def validate(
        self, df: DataFrame, text_col: str = TEXT, strict: bool = False
    ) -> DataFrame:
        """Keep every row and add ``clean_text``, ``clean_length`` and ``status``.

        With ``strict``, the first rejected text fails the query instead.
        """
        length = steps.text_length(F.col("clean_text"))
        validated_df = self.normalize(df, text_col, "clean_text").withColumns(
            {"clean_length": length, "status": self.status(length)}
        )
        if not strict:
            return validated_df
        bounds = f"{self.min_len} to {self.max_len}"
        error_message = F.when(
            F.col("status") == EMPTY, "Nothing is left of the text"
        ).otherwise(
            F.format_string(
                f"The cleaned text has %d characters, not {bounds}", "clean_length"
            )
        )
        return validated_df.where(
            F.assert_true(F.col("status") == OK, error_message).isNull()
        )

    def trace(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Add a ``stages`` array with the raw text and the output of each normalization step."""
        df = df.withColumn("_stored", coerced_text(df, text_col))
        df = self._repair(df, F.col("_stored"), "_repaired")
        df = self.contractions.replace(df, F.col("_repaired"), "_expanded")
        df = df.withColumn("_lowered", steps.lowercase(F.col("_expanded")))
        df = df.withColumn("_squeezed", steps.squeeze_whitespace(F.col("_lowered")))
        temp_cols = ("_stored", "_repaired", "_expanded", "_lowered", "_squeezed")
        stages = F.array(*temp_cols, steps.tidy_punctuation(F.col("_squeezed")))
        return df.withColumn("stages", evaluate_once(stages)).drop(*temp_cols)

    def clean_extended(
        self, df: DataFrame, typos: Lexicon, masks: Lexicon, text_col: str = TEXT
    ) -> DataFrame:
        """Like ``clean``, but also fix typos, mask terms and add terminal punctuation.

        Typos are fixed first, because a correction may produce a contraction. ``n_fixed`` and
        ``n_masked`` count the replacements.
        """
        text = column_named(text_col)
        df = typos.replace(df, coerced_text(df, text_col), text_col, "n_fixed")
        df = self._repair(df, text, text_col)
        df = self.contractions.replace(df, text, text_col, then=steps.lowercase)
        df = masks.replace(df, text, text_col, "n_masked", then=_finalize_sentence)
        return df.where(self.accepts(text))

    def clean_until_stable(
        self, df: DataFrame, text_col: str = TEXT, max_passes: int = 10
    ) -> DataFrame:
        """Repeat normalization until each text stops changing; e.g. ``DONT`` takes two passes.

        Keeps every row and adds ``n_passes`` (passes that changed the text) and ``kept`` (length is valid).
        """
        initial_state = _progress(
            coerced_text(df, text_col), F.lit(0).cast("long"), F.lit(False)
        )
        if self.rules is None and isinstance(self.contractions, InlineLexicon):
            df = df.withColumn(
                "_progress", evaluate_once(self._loop_in_row(initial_state, max_passes))
            )
        else:
            df = self._loop_over_table(
                df.withColumn("_progress", initial_state), max_passes
            )
        text = F.col("_progress.text")
        return df.withColumns(
            {
                text_col: text,
                "n_passes": F.col("_progress.n_passes"),
                "kept": self.accepts(text),
            }
        ).drop("_progress")

    def _repair(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        if self.rules is None:
            return df.withColumn(output_col, repair_contractions(text))
        return apply_rules(df, self.rules, text, output_col)

    def _loop_in_row(self, initial_state: Column, max_passes: int) -> Column:
        """Iterate within one expression, so the table is scanned once and stable rows stop early."""

        def apply_pass(state: Column, _: Column) -> Column:
            cleaned = _normalize_expanded_text(
                self.contractions.rewrite(repair_contractions(state["text"]))
            )
            next_state = let(cleaned, lambda text: _update_progress(state, text))
            return F.when(state["stable"], state).otherwise(next_state)

        return F.aggregate(
            F.array_repeat(F.lit(0), max_passes), initial_state, apply_pass
        )

    def _loop_over_table(self, pending_df: DataFrame, max_passes: int) -> DataFrame:
        """Iterate at the DataFrame level, for steps that need a join. Only changed rows are reprocessed."""
        is_stable = F.col("_progress.stable")
        stable_dfs = []
        for _ in range(max_passes):
            cleaned_df = self.normalize(
                pending_df.withColumn("_next", F.col("_progress.text")), "_next"
            )
            next_state = _update_progress(F.col("_progress"), F.col("_next"))
            checkpointed_df = checkpoint_dataframe(
                cleaned_df.withColumn("_progress", next_state).drop("_next")
            )
            stable_dfs.append(checkpointed_df.where(is_stable))
            pending_df = checkpointed_df.where(~is_stable)
            if pending_df.isEmpty():
                break
        return reduce(DataFrame.unionByName, stable_dfs, pending_df)


def strip_punctuation(
    df: DataFrame, contractions: Lexicon = ENGLISH_CONTRACTIONS, text_col: str = TEXT
) -> DataFrame:
    """Remove all punctuation, expanding contractions first so that they are not split."""
    return contractions.replace(
        df, column_named(text_col), text_col, then=steps.remove_punctuation
    )


def _normalize_expanded_text(expanded: Column) -> Column:
    return steps.normalize_whitespace_and_punctuation(steps.lowercase(expanded))


def _finalize_sentence(lowered: Column) -> Column:
    return let(
        steps.normalize_whitespace_and_punctuation(lowered), steps.add_terminator
    )


def _progress(text: Column, n_passes: Column, is_stable: Column) -> Column:
    return F.struct(
        text.alias("text"), n_passes.alias("n_passes"), is_stable.alias("stable")
    )


def _update_progress(state: Column, cleaned: Column) -> Column:
    has_changed = cleaned != state["text"]
    return _progress(
        cleaned, state["n_passes"] + has_changed.cast("long"), ~has_changed
    )
