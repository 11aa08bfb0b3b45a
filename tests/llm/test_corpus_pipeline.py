"""All stages of the corpus pipeline over a few documents made up for the test."""

import corpus_pipeline

ITEM = "which of these nine rivers reaches the northern sea after crossing more than two borders and one desert"
STORY = "the old ferry left the harbour at dawn with {} crates of oranges and a piano that nobody on board could play"


def test_stages_keep_one_document_of_each_text(spark, tokenizers, workdir):
    texts = [
        (1, STORY.format("forty")), (2, "  " + STORY.format("forty").replace(" ", "\n")), (2, STORY.format("forty")),
        (3, None), (4, ""), (5, "Yes, we went to the market early and came home with bread, figs and far too many lemons."),
        (6, "Chapter 42 begins here, where the miller's daughter finds the letter that her uncle hid in the clock."),
        (7, f"Some quiz of last year asked {ITEM}, and few could tell."), (None, "A page without a number tells of snow in the hills."),
    ]
    documents = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, "Yes"), (2, "42"), (3, ITEM), (4, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    left = corpus_pipeline.run(spark, workdir).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 1, 3, 5, 6]
    decoded = {r.doc_id: r.decoded for r in left}
    assert decoded[3] == "" and "market" in decoded[5]
