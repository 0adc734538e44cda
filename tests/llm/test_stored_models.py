import pytest

from evenhand.llm import language, personal_data, quality
from evenhand.llm.queries import read_table
from evenhand.llm.stored_models import load_model, save_model
from tests.llm.corpus import sorted_row_reprs


@pytest.mark.parametrize("name", ["language", "quality", "personal_data"])
def test_latest_saved_model_matches_fitted_model_predictions(
    spark, small_tables, tmp_path, name
):
    docs, labels = (
        read_table(spark, small_tables, table) for table in ("documents", "labels")
    )
    fit, predict = {
        "language": (language.fit_language_model, language.identify_language),
        "quality": (
            lambda df: quality.fit_quality_model(df, labels),
            quality.score_quality,
        ),
        "personal_data": (
            personal_data.fit_span_classifier,
            personal_data.find_personal_data,
        ),
    }[name]
    for model in (fit(docs.limit(0)), fit(docs)):
        save_model(spark, model, str(tmp_path), name)
        loaded_model = load_model(spark, str(tmp_path), name)
        actual, expected = (
            predict(docs, m).drop("text").collect() for m in (loaded_model, model)
        )
        assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path), "quality")
