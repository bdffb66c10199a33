from snapdiff.llm import queries
from snapdiff.llm.language import identify_languages, train_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, frame, random_text, with_clashing_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages; the first uses two scripts (Latin and Cyrillic).
STYLES = [
    ("aa", ("ta", "ne", "ri", "son", "mel")),
    ("aa", ("та", "не", "ри", "сон", "мел")),
    ("bb", ("ta", "ku", "zo", "pf", "mel")),
    ("cc", ("é", "oux", "ri", "qua", "gn")),
]


def make_labelled_rows(seeds):
    return [
        (
            seed,
            random_text(seed, 10 + seed % 50, STYLES[seed % 4][1]),
            STYLES[seed % 4][0],
        )
        for seed in seeds
    ]


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    training_rows = [
        *make_labelled_rows(range(600)),
        (900, None, "aa"),
        (901, "12 34", "dd"),
        (902, "unlabelled", None),
    ]
    model = train_language_model(
        frame(spark, training_rows, LABELLED_SCHEMA),
        centroids_per_language=3,
        sample_per_language=60,
    )
    assert model.languages == ["aa"] * 3 + ["bb"] * 3 + ["cc"] * 3
    held_out_rows = make_labelled_rows(range(1000, 1200))
    unknown_lang_rows = [
        (1, "αβγ δεζ ηθι " * 9, "aa"),
        (2, random_text(2, 50, ("wy", "xh", "ta", "vj")), "aa"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(
            frame(spark, held_out_rows + unknown_lang_rows, LABELLED_SCHEMA), model
        ).collect()
    }
    assert all(
        predictions[doc_id].nearest_lang == lang and 0 < predictions[doc_id].score <= 1
        for doc_id, _, lang in held_out_rows
    )
    assert sum(predictions[doc_id].rejected for doc_id, _, _ in held_out_rows) < 8
    assert predictions[1].lang == predictions[2].lang == "und"

    edge_case_predictions = identify_languages(
        with_clashing_columns(frame(spark, [*EDGE_CASE_ROWS, (9, "1 + 2")])), model
    ).collect()
    assert len(edge_case_predictions) == len(EDGE_CASE_ROWS) + 1
    assert [
        (row.doc_id, row.score)
        for row in edge_case_predictions
        if row.nearest_lang == "und"
    ] == [(n, 0) for n in (1, 2, 3, None, 9)]
    assert identify_languages(frame(spark, []), model).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(frame(spark, [(1, "some text")]), model).first().lang
        == "und"
    )


def test_language_id_query_is_accurate_on_held_out_documents(spark, medium_tables):
    held_out_df = queries.language_id(spark, medium_tables).filter("held_out")
    labelled_df = held_out_df.join(
        queries.table(spark, medium_tables, "documents"), "doc_id"
    )
    count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98
