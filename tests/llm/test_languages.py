"""Languages of held-out documents and of web pages."""

from pyspark.sql import functions as F

from harvestline.llm import languages, queries
from harvestline.sources.tables import read_table
from tests.llm.corpus import frame

TONGUES = {
    "en": "the river runs under the old stone bridge and the morning is quiet",
    "de": "der fluss fließt unter der alten brücke und der morgen ist still",
}


def test_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("lang IS NOT NULL AND length(text) > 200")
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = languages.fit(docs.where(~held))
    found = languages.identify(docs.where(held), model)
    right, known, n = found.agg(
        F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("recognized").cast("int")), F.count("*")
    ).first()
    assert n > 100 and right > 0.97 and known > 0.97


def test_pages_use_text_markup_and_address(spark, tmp_path):
    """Invented pages: the text decides, and what surrounds it helps where it is missing."""
    pick = lambda lang, i: " ".join(TONGUES[lang].split()[(i * k) % 12] for k in range(1, 12))
    frame(spark, [(i, pick(lang, i), lang, None) for lang in TONGUES for i in range(40)]).write.parquet(str(tmp_path / "documents.parquet"))
    page = lambda lang, i, said: f'<html{said}><script>der die das</script><p>{pick(lang, i)}</p></html>'
    data = [(i, f"https://www.a.de/{i}", page("de", i, "")) for i in range(30)]
    data += [(100 + i, f"http://b.com:80/{i}", page("en", i, ' lang="en-GB"')) for i in range(30)]
    data += [(200, "https://www.a.de/x", "<p></p>"), (201, "http://c.com/", '<HTML LANG=de><p></p>'), (202, None, None)]
    data += [(203, "http://b.com/long", page("en", 5, "") * 3000), data[0]]
    spark.createDataFrame(data, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = queries.page_languages(spark, str(tmp_path)).collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(data)
    assert {found[i].language for i in range(30)} == {"de"} and {found[100 + i].language for i in range(30)} == {"en"}
    assert (found[200].language, found[200].recognized) == ("de", False)
    assert (found[201].language, found[201].declared, found[201].host) == ("de", "de", "c.com")
    assert not found[202].recognized and found[203].language == "en"


def test_texts_are_scored_once_for_the_rows(spark):
    docs = frame(spark, [(i, TONGUES["en"], "en", f"s{i % 3}") for i in range(20)])
    found = languages.identify(docs, languages.fit(docs), levels=["lang", "source"])
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") <= 2
    assert {r.language for r in found.collect()} == {"en"}
