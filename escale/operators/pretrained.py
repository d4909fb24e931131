"""Sentiment inference on reviews with a user-supplied pretrained classifier."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from escale.operators.frames import join_key_aggregate, with_columns
from escale.operators.sentiment import harmonize_sentiment

# Maps a text to a model-specific label and a confidence score.
Analyser = Callable[[str], tuple[str, float]]

WINDOW_TOKENS = 512


def with_model_sentiment(
    df: DataFrame, load_analyser: Callable[[], Analyser]
) -> DataFrame:
    """Add the harmonised sentiment of each review; `load_analyser` runs once per task.

    Inference runs once per distinct text. Empty texts and inference failures default to neutral,
    and failures are recorded in `analysis_error`.
    """

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        analyser = load_analyser()

        def try_predict(text: str) -> tuple:
            try:
                return (*analyser(text), None)
            except Exception as error:
                return None, None, repr(error)

        for batch in batches:
            predictions = [
                (key, *try_predict(text))
                for key, text in zip(batch["_text"], batch["retour_client"])
            ]
            yield pd.DataFrame(
                predictions, columns=["_text", "raw_label", "score", "analysis_error"]
            )

    keyed_df = with_columns(df, _text="unhex(sha2(retour_client, 256))")
    texts_df = (
        keyed_df.where("retour_client != ''")
        .select("_text", "retour_client")
        .distinct()
    )
    predictions_df = texts_df.mapInPandas(
        predict_batches,
        "_text binary, raw_label string, score double, analysis_error string",
    )
    scored_df = join_key_aggregate(keyed_df, predictions_df, "_text")
    return harmonize_sentiment(scored_df).drop("_text", "raw_label", "score")


def ship_onnx_model(spark: SparkSession, model_dir: str) -> Callable[[], Analyser]:
    """Send a folder with `model.onnx`, `tokenizer.json` and `config.json` to the executors."""
    spark.sparkContext.addFile(model_dir, recursive=True)
    return partial(_onnx_analyser, Path(model_dir).name)


def _onnx_analyser(shipped_folder: str) -> Analyser:
    import onnxruntime
    from tokenizers import Tokenizer

    model_dir = Path(SparkFiles.get(shipped_folder))
    labels = json.loads((model_dir / "config.json").read_text())["id2label"]
    tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.enable_truncation(WINDOW_TOKENS)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_dir / "model.onnx", options)

    def predict_proba(window) -> np.ndarray:
        inputs = {
            "input_ids": window.ids,
            "attention_mask": window.attention_mask,
            "token_type_ids": window.type_ids,
        }
        input_feed = {
            spec.name: np.array([inputs[spec.name]], np.int64)
            for spec in session.get_inputs()
        }
        logits = session.run(None, input_feed)[0][0]
        exp_logits = np.exp(logits - logits.max())
        return exp_logits / exp_logits.sum()

    def predict(text: str) -> tuple[str, float]:
        # Split texts over the token limit into windows and take their length-weighted average.
        encoding = tokenizer.encode(text)
        windows = [encoding, *encoding.overflowing]
        mean_probs = np.average(
            [predict_proba(w) for w in windows],
            axis=0,
            weights=[len(w) for w in windows],
        )
        return labels[str(mean_probs.argmax())], float(mean_probs.max())

    return predict
