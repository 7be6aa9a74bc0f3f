"""Privacy jobs: reference SQL, crypto round trips and checks against Python's hmac."""

from __future__ import annotations

import base64
import hashlib
import hmac

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loam.functions import crypto
from loam.plans import privacy as pv
from tests.conftest import assert_same

CASES = [
    (pv.retention_purge, pv.RETENTION_PURGE_SQL),
    (pv.subject_access, pv.SUBJECT_ACCESS_SQL),
    (pv.subject_erasure, pv.SUBJECT_ERASURE_SQL),
    (pv.filter_consented, pv.FILTER_CONSENTED_SQL),
    (pv.mask_pii, pv.MASK_PII_SQL),
    (pv.audit_encryption, pv.AUDIT_ENCRYPTION_SQL),
    (pv.hash_payloads, pv.HASH_PAYLOADS_SQL),
    (pv.audit_log_digest, pv.AUDIT_LOG_DIGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_store_with_consent_round_trip(spark, odd):
    out = pv.store_with_consent(spark, odd)
    src = pv.read_table(spark, odd, "consents").select("user_id", F.col("data").alias("orig"), F.col("consent").alias("c"))
    j = out.join(src, "user_id").withColumn(
        "back", crypto.aes_gcm_decrypt(F.col("stored"), pv.DEMO_STORE_KEY).cast("string"))
    bad = j.filter(F.col("encrypted") & (F.col("back") != F.col("orig")))
    assert bad.count() == 0
    assert j.filter(F.col("encrypted") != (F.col("c").eqNullSafe(True) & F.col("orig").isNotNull())).count() == 0
    assert "stored" in out.columns and all(pv.DEMO_STORE_KEY.hex() not in c for c in out.columns)


def test_encrypt_round_trip_and_wrong_password(spark, odd):
    enc = pv.encrypt_payloads(spark, odd)
    back = pv.decrypt_frame(enc, pv.DEMO_PASSWORD).join(
        pv.read_table(spark, odd, "consents").select("user_id", F.col("data").alias("orig")), "user_id")
    assert back.filter(F.col("data") != F.col("orig")).count() == 0
    assert back.filter(F.col("data").isNull()).count() == 0
    wrong = pv.decrypt_frame(enc, "not the password").join(
        pv.read_table(spark, odd, "consents").select("user_id", F.col("data").alias("orig")), "user_id")
    assert wrong.filter(F.col("data") == F.col("orig")).count() == 0


def test_ciphertext_decrypts_with_python_pbkdf2(spark):
    # Made-up payload for the test.
    df = spark.createDataFrame([Row(user_id=1, data="hello wörld")])
    row = pv.encrypt_frame(df, "data", "pw").first()
    salt = base64.b64decode(row.salt)
    key = hashlib.pbkdf2_hmac("sha256", b"pw", salt, 100_000, 32)
    assert len(base64.b64decode(row.ciphertext)) == 32 and "\n" not in row.ciphertext
    back = spark.createDataFrame([(row.ciphertext,)], "c string").select(
        crypto.aes_cbc_decrypt(crypto.from_b64("c"), key).cast("string")).first()[0]
    assert back == "hello wörld"


def test_hmac_matches_python(spark, odd):
    out = pv.hmac_payloads(spark, odd).join(pv.read_table(spark, odd, "consents"), "user_id").collect()
    for r in out[:300]:
        want = base64.b64encode(hmac.new(b"test-signing-key-01", r.data.encode(), hashlib.sha256).digest()).decode()
        assert r.signature == want and r.valid
    # Made-up signatures for the test: altered, malformed and empty.
    df = spark.createDataFrame([("abc", "not base64!"), ("abc", ""), ("abd", out[0].signature)], "d string, s string")
    assert [r[0] for r in df.select(crypto.hmac_verify("d", "s", b"test-signing-key-01")).collect()] == [False] * 3


def test_seal_detects_tampering(spark, odd):
    src = pv.read_table(spark, odd, "consents").filter(F.col("data").isNotNull())
    sealed = pv.seal_frame(src, "pw", pv.SIGNING_KEY)
    # Deliberately corrupted ciphertext for the test: one character changed in every tenth user's row.
    flip = F.concat(F.substring("ciphertext", 1, 20),
                    F.when(F.substring("ciphertext", 21, 1) == "A", "B").otherwise("A"),
                    F.expr("substring(ciphertext, 22)"))
    tampered = sealed.withColumn("ciphertext", F.when(F.col("user_id") % 10 == 0, flip).otherwise(F.col("ciphertext")))
    out = pv.unseal_frame(tampered, "pw", pv.SIGNING_KEY)
    assert out.filter((F.col("user_id") % 10 == 0) & F.col("intact")).count() == 0
    j = out.filter(F.col("user_id") % 10 != 0).join(src.select("user_id", F.col("data").alias("o")), "user_id")
    assert j.filter(~F.col("intact") | (F.col("data") != F.col("o"))).count() == 0


def test_rows_sealed_with_one_salt_are_not_sent_to_one_task(spark, tmp_path):
    rows = [(i, f"payload {i}") for i in range(40)]
    path = str(tmp_path / "sealed")
    pv.seal_frame(spark.createDataFrame(rows, "user_id long, data string"), "pw", pv.SIGNING_KEY).repartition(4).write.parquet(path)
    out = pv.unseal_frame(spark.read.parquet(path), "pw", pv.SIGNING_KEY)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(salt" not in plan
    assert sorted((r.user_id, r.data, r.intact) for r in out.collect()) == [(i, text, True) for i, text in rows]


def test_retention_edges(spark):
    import datetime as dt
    cut = dt.datetime(2024, 1, 2)
    rows = [(1, True, cut - dt.timedelta(days=9)), (2, False, cut - dt.timedelta(days=9)),
            (3, None, cut - dt.timedelta(days=9)), (4, False, cut), (5, False, cut - dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "user_id long, consent boolean, created_at timestamp")
    assert sorted(r.user_id for r in pv.retention_purge_frame(df).collect()) == [1, 3, 4]


def test_store_key_is_hidden_from_plans(spark, odd):
    out = pv.store_with_consent(spark, odd)
    plan = out._jdf.queryExecution().toString().lower()
    assert pv.DEMO_STORE_KEY.hex() not in plan


def test_erasure_job_writes_tables_and_audit(spark, odd, tmp_path):
    counts = pv.run_erasure(spark, odd, str(tmp_path / "out"), str(tmp_path / "audit"))
    assert counts["consents"] == pv.subject_erasure(spark, odd).count()
    requests = pv.read_table(spark, odd, "privacy_requests")
    kept = spark.read.parquet(str(tmp_path / "out" / "privacy_requests"))
    assert counts["privacy_requests"] == kept.count() == requests.join(pv.erasure_users(requests), "user_id", "left_anti").count() < requests.count()
    audit = spark.read.parquet(str(tmp_path / "audit"))
    assert set(audit.columns) == {"ts", "digest", "date"}
    assert audit.count() == pv.erasure_users(pv.read_table(spark, odd, "privacy_requests")).count()


def test_derived_key_is_hidden_from_plans(spark):
    import base64 as b64
    # Made-up payload and password for the test.
    df = spark.createDataFrame([(1, "secret payload")], "user_id long, data string")
    enc = pv.encrypt_frame(df, "data", "pw", salt=b"0123456789abcdef")
    key = pv.crypto.derive_key("pw", b"0123456789abcdef")
    plan = enc._jdf.queryExecution().toString().lower()
    assert key.hex() not in plan and b64.b64encode(key).decode().lower() not in plan
