from orrery.functions.xml import extract_children


def test_extract_children_handles_odd_documents(spark):
    # made-up XML documents for the test, including a missing child, repeats and escaped text
    docs = [(1, "<part><name>bolt</name><brand>B&amp;Q</brand></part>"),
            (2, "<part><name>nut</name><name>washer</name><type>small</type></part>"),
            (3, "<part/>")]
    df = spark.createDataFrame(docs, "id long, xml string")
    rows = {r["id"]: r for r in extract_children(df, "xml", ["name", "brand", "type"], "id").collect()}
    assert rows[1]["name"] == "bolt" and rows[1]["brand"] == "B&Q" and rows[1]["type"] == ""
    assert rows[1]["text"] == "boltB&Q"
    assert rows[2]["name"] == "nut" and rows[2]["children"] == ["nut", "washer", "small"]
    assert rows[3]["children"] == [] and rows[3]["text"] == ""
