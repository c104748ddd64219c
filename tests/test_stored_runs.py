from connscope.plans import pipeline


def test_later_session_reads_the_stored_preparation(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    first = pipeline.cleaned_run(spark, folder)
    pipeline.forget_prepared()  # what a new session starts with

    def build(*_):
        raise AssertionError("prepared again")

    monkeypatch.setattr(pipeline, "build_cleaned", build)
    again = pipeline.cleaned_run(spark, folder)
    assert (again.path, again.fences, again.c33, again.c66) == (first.path, first.fences, first.c33, first.c66)
    assert again.quality_log(spark).first() == first.quality_log(spark).first()
    assert again.table.count() == first.rows_after
