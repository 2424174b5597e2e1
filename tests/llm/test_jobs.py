"""Digest columns of the text jobs; the address, number and key are made up for the test."""

import hashlib

from meterline.llm import jobs


def test_personal_data_counts(spark, workdir):
    text = "é me@home.example or 10.0.0.1, 10.0.0.2"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r for r in jobs.document_personal_data(spark, workdir).collect()}
    listed = "email:2:17,ip:21:29,ip:31:39"
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 2, 0, 0) and got[1].spans == listed
    assert got[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert got[2].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
