import pytest


def test_a_stored_model_labels_posts_of_unknown_words(spark):
    from tallow.plans.authors import fit_author_model, label_posts
    from tallow.session import scratch_path

    schema = "unit_id long, gender string, text string, sidebar_color string, link_color string"
    # Made-up posts.
    learned = [(i, "brand" if i % 3 else "male", "great sale" if i % 3 else "my football", "FF0000", None) for i in range(30)]
    path = scratch_path(spark, "author-model")
    fit_author_model(spark.createDataFrame(learned, schema), path)
    new = [(1, None, "football zebra", None, None), (2, None, "sale!", "unseen", "unseen"), (3, None, "", None, None), (4, "male", "zebra", None, None)]
    got = {r.unit_id: r.prediction for r in label_posts(spark.createDataFrame(new, schema), path).collect()}
    assert got == {1: "male", 2: "brand", 3: "brand", 4: "brand"}
