"""Personal-data jobs over the consent store: consent, retention, subject requests, crypto, audit.

``consents`` holds one row per user with a JSON payload, a consent flag and
whether the payload is ciphertext; ``privacy_requests`` holds access and
erasure requests (kind in any case, possibly padded).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions import crypto
from loam.functions.text import strip_blanks
from loam.functions.times import as_timestamp
from loam.session import fresh_path
from loam.sources.file_tables import Rewrite, delete_keys, delete_where
from loam.sources.tables import read_table

RUN_AS_OF = dt.datetime(2025, 1, 1)
RETENTION_DAYS = 365
# Demonstration secrets, derived from fixed phrases; real jobs receive their own.
DEMO_STORE_KEY = hashlib.sha256(b"loam demo store key").digest()
DEMO_PASSWORD = "loam demo password"
SIGNING_KEY = b"test-signing-key-01"
# Masking rules applied in order: a JSON "name" value, then national ids like AB-123-4567.
NAME_VALUE = r'("name": ")[^"]*(")'
NATIONAL_ID = r"[A-Z]{2}-[0-9]{3}-[0-9]{4}"


def _consents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consents")


def request_kind(c="kind"):
    """Request kind, trimmed and lower-cased."""
    return F.lower(strip_blanks(F.col(c) if isinstance(c, str) else c))


def store_requests(requests: DataFrame, key: bytes, as_of=RUN_AS_OF) -> DataFrame:
    """Store payloads AES-GCM encrypted when the user consents, else NULL; stamp the store time."""
    stored = F.when(F.col("consent").eqNullSafe(True) & F.col("data").isNotNull(),
                    crypto.aes_gcm_encrypt("data", key))
    return requests.select(
        "user_id", "consent", stored.alias("stored"), stored.isNotNull().alias("encrypted"),
        as_timestamp(as_of).alias("created_at"),
    )


def store_with_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Consent-gated encrypted store of every payload, under the demonstration key."""
    crypto.hide_keys(spark)
    return store_requests(_consents(spark, folder), DEMO_STORE_KEY)


def past_retention(as_of=RUN_AS_OF, days: int = RETENTION_DAYS) -> Column:
    """Whether a row is older than the cutoff and its owner refused consent."""
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (F.col("created_at") < cutoff) & (F.col("consent") == F.lit(False))


def retention_purge_frame(consents: DataFrame, as_of=RUN_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows left after deleting those past their retention."""
    return consents.filter(~F.coalesce(past_retention(as_of, days), F.lit(False)))


def purge_files(spark: SparkSession, table: str, as_of=RUN_AS_OF, days: int = RETENTION_DAYS) -> Rewrite:
    """Purge a consent store kept as a file table, rewriting only files with rows past their retention."""
    return delete_where(spark, table, past_retention(as_of, days))


def retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Consent rows left after the 365-day retention purge."""
    return retention_purge_frame(_consents(spark, folder))


def run_retention_purge(spark: SparkSession, folder: str, target: str) -> int:
    """Rewrite the consent store without the purged rows at a new path; returns the rows kept."""
    kept = retention_purge(spark, folder)
    kept.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).count()


RETENTION_PURGE_SQL = """
SELECT * FROM consents
WHERE NOT coalesce(created_at < TIMESTAMPTZ '2024-01-02 00:00:00+00' AND consent = false, false)
"""


def subject_access_frame(requests: DataFrame, consents: DataFrame, key: bytes) -> DataFrame:
    """Answer access requests: found flag, consent, time and the data, decrypted where flagged."""
    crypto.hide_keys(requests.sparkSession)
    access = requests.filter(request_kind() == "access").select("request_id", "user_id")
    store = consents.select("user_id", "data", "consent", "created_at", "encrypted", F.lit(True).alias("found"))
    joined = access.join(store, "user_id", "left")
    clear = F.when(
        F.col("encrypted").eqNullSafe(True),
        crypto.aes_gcm_decrypt(crypto.from_b64("data"), key).cast("string"),
    ).otherwise(F.col("data"))
    return joined.select(
        "request_id", "user_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "consent", "created_at", clear.alias("data"),
    )


def subject_access(spark: SparkSession, folder: str) -> DataFrame:
    """Each access request with the requester's stored data, decrypted where flagged."""
    return subject_access_frame(read_table(spark, folder, "privacy_requests"), _consents(spark, folder),
                                DEMO_STORE_KEY)


SUBJECT_ACCESS_SQL = """
SELECT r.request_id, r.user_id, c.user_id IS NOT NULL AS found, c.consent, c.created_at,
       CASE WHEN c.encrypted THEN NULL ELSE c.data END AS data
FROM privacy_requests r LEFT JOIN consents c ON r.user_id = c.user_id
WHERE lower(trim(r.kind)) = 'access'
"""


def erasure_users(requests: DataFrame) -> DataFrame:
    """Distinct users who asked for erasure."""
    return requests.filter(request_kind() == "erasure").select("user_id").distinct()


def subject_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The consent store without any row of users who asked for erasure."""
    users = erasure_users(read_table(spark, folder, "privacy_requests"))
    return _consents(spark, folder).join(users, "user_id", "left_anti")


def erase_everywhere(tables: dict[str, DataFrame], users: DataFrame, key: str = "user_id") -> dict[str, DataFrame]:
    """Every table keyed by the user, without the erased users' rows."""
    return {name: t.join(users.select(key), key, "left_anti") for name, t in tables.items()}


def erasure_audit_events(users: DataFrame, as_of=RUN_AS_OF) -> DataFrame:
    """One audit event per erased user, as text for the digest-only audit log."""
    return users.select(
        as_timestamp(as_of).alias("ts"),
        F.concat(F.lit("erasure user_id="), F.col("user_id").cast("string")).alias("log"),
    )


def run_erasure(spark: SparkSession, folder: str, out_dir: str, audit_path: str, as_of=RUN_AS_OF) -> dict[str, int]:
    """Erase requesters from every user-keyed table and log each erasure as an audit digest.

    Each reduced table goes to ``out_dir/<table>``; the audit log keeps only
    the time and SHA-256 of each erasure event.
    """
    users = erasure_users(read_table(spark, folder, "privacy_requests"))
    tables = {"consents": _consents(spark, folder), "privacy_requests": read_table(spark, folder, "privacy_requests")}
    counts = {}
    for name, kept in erase_everywhere(tables, users).items():
        kept.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        counts[name] = spark.read.parquet(f"{out_dir}/{name}").count()
    append_audit_log(audit_digest_frame(erasure_audit_events(users, as_of)), audit_path)
    return counts


def erase_from_files(spark: SparkSession, requests: DataFrame, tables: list[str], audit_path: str, as_of=RUN_AS_OF) -> dict[str, Rewrite]:
    """Erase requesters from file tables keyed by ``user_id`` and log each erasure as an audit digest.

    Only files that hold a requester's rows are rewritten. Returns, per table, the
    replaced files, which are to be deleted to complete the erasure. The log is written
    last: a run that stops before it can be repeated as a whole.
    """
    users = erasure_users(requests)
    rewrites = {table: delete_keys(spark, table, users, "user_id") for table in tables}
    append_audit_log(audit_digest_frame(erasure_audit_events(users, as_of)), audit_path)
    return rewrites


SUBJECT_ERASURE_SQL = """
SELECT * FROM consents
WHERE user_id NOT IN (SELECT user_id FROM privacy_requests WHERE lower(trim(kind)) = 'erasure')
"""


def filter_consented(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: processing is allowed only for users with recorded consent."""
    consenting = _consents(spark, folder).filter(F.col("consent").eqNullSafe(True)).select("user_id").distinct()
    req = read_table(spark, folder, "privacy_requests").select("request_id", "user_id")
    joined = req.join(consenting.withColumn("allowed", F.lit(True)), "user_id", "left")
    return joined.select("request_id", "user_id", F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed"))


FILTER_CONSENTED_SQL = """
SELECT request_id, user_id, user_id IN (SELECT user_id FROM consents WHERE consent) AS allowed FROM privacy_requests
"""


def mask_payloads(consents: DataFrame) -> DataFrame:
    """Mask names, then national ids, in readable payloads of consenting users."""
    eligible = F.col("consent").eqNullSafe(True) & ~F.col("encrypted").eqNullSafe(True) & F.col("data").isNotNull()
    masked = F.regexp_replace(F.regexp_replace(F.col("data"), NAME_VALUE, "$1***$2"), NATIONAL_ID, "XX-XXX-XXXX")
    return consents.select("user_id", F.when(eligible, masked).otherwise(F.col("data")).alias("data"))


def mask_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads with names and national ids masked for consenting users."""
    return mask_payloads(_consents(spark, folder))


MASK_PII_SQL = """
SELECT user_id,
       CASE WHEN consent AND NOT coalesce(encrypted, false) AND data IS NOT NULL
            THEN regexp_replace(regexp_replace(data, '("name": ")[^"]*(")', '\\1***\\2', 'g'),
                                '[A-Z]{2}-[0-9]{3}-[0-9]{4}', 'XX-XXX-XXXX', 'g')
            ELSE data END AS data
FROM consents
"""


def audit_encryption(spark: SparkSession, folder: str) -> DataFrame:
    """For each requesting user, whether their stored record is flagged encrypted."""
    users = read_table(spark, folder, "privacy_requests").select("user_id").distinct()
    flags = _consents(spark, folder).select("user_id", "encrypted")
    return users.join(flags, "user_id", "left").select(
        "user_id", F.coalesce(F.col("encrypted"), F.lit(False)).alias("encrypted")
    )


AUDIT_ENCRYPTION_SQL = """
SELECT u.user_id, coalesce(c.encrypted, false) AS encrypted
FROM (SELECT DISTINCT user_id FROM privacy_requests) u LEFT JOIN consents c ON u.user_id = c.user_id
"""


def encrypt_frame(df: DataFrame, column: str, password: str, salt: bytes | None = None, *more: Column) -> DataFrame:
    """AES-256-CBC ciphertext (IV first, base64) under a PBKDF2 key, with the salt and ``more`` columns alongside."""
    salt = salt or crypto.new_salt()
    key = crypto.derive_key(password, salt)
    crypto.hide_keys(df.sparkSession)
    return df.select(
        "user_id",
        crypto.b64(crypto.aes_cbc_encrypt(column, key)).alias("ciphertext"),
        crypto.b64(F.lit(salt)).alias("salt"),
        *more,
    )


def decrypt_frame(sealed: DataFrame, password: str) -> DataFrame:
    """Inverse of :func:`encrypt_frame`: adds ``data`` (NULL when decryption fails).

    One key is derived per distinct salt (one per encryption run), on the executors,
    and joined to the rows that it opens. The salts are written first, so that Spark
    knows how few they are and leaves the sealed rows where they lie.
    """
    import base64

    @F.udf("binary")
    def key_of(salt: str) -> bytes:
        return crypto.derive_key(password, base64.b64decode(salt))

    crypto.hide_keys(sealed.sparkSession)
    salts = fresh_path(sealed.sparkSession, "salts")
    sealed.select("salt").where("salt IS NOT NULL").distinct().write.parquet(salts)
    keys = sealed.sparkSession.read.schema("salt string").parquet(salts).withColumn("__key", key_of("salt"))
    opened = crypto.aes_cbc_decrypt(crypto.from_b64("ciphertext"), F.col("__key"))
    return sealed.join(keys, "salt", "left").select(*sealed.columns, opened.alias("data_bytes")).withColumn("data", F.col("data_bytes").cast("string"))


def encrypt_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL payload encrypted with a password-derived key and a fresh salt."""
    c = _consents(spark, folder).filter(F.col("data").isNotNull())
    return encrypt_frame(c, "data", DEMO_PASSWORD)


def hash_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of each payload and a check against the digest recomputed from the stored data."""
    c = _consents(spark, folder)
    digest = crypto.sha256_hex("data")
    return c.select("user_id", digest.alias("sha256"), (digest == crypto.sha256_hex("data")).alias("verified"))


HASH_PAYLOADS_SQL = "SELECT user_id, sha256(data) AS sha256, CASE WHEN data IS NOT NULL THEN true END AS verified FROM consents"


def hmac_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """HMAC-SHA256 signature of each payload and its verification."""
    crypto.hide_keys(spark)
    c = _consents(spark, folder).filter(F.col("data").isNotNull())
    signed = c.select("user_id", "data", crypto.hmac_sign("data", SIGNING_KEY).alias("signature"))
    return signed.select("user_id", "signature", crypto.hmac_verify("data", "signature", SIGNING_KEY).alias("valid"))


def seal_frame(df: DataFrame, password: str, signing_key: bytes, salt: bytes | None = None) -> DataFrame:
    """Ciphertext, salt and an HMAC of the plaintext, to be written together."""
    return encrypt_frame(df, "data", password, salt, crypto.hmac_sign("data", signing_key).alias("signature"))


def unseal_frame(sealed: DataFrame, password: str, signing_key: bytes) -> DataFrame:
    """Decrypt sealed rows; intact when decryption succeeds and the HMAC of the result matches."""
    opened = decrypt_frame(sealed, password)
    mac = crypto.b64(crypto.hmac_sha256(F.col("data_bytes"), signing_key))
    intact = F.coalesce(F.col("data_bytes").isNotNull() & (mac == F.col("signature")), F.lit(False))
    return opened.select("user_id", F.when(intact, F.col("data")).alias("data"), intact.alias("intact"))


def audit_digest_frame(events: DataFrame) -> DataFrame:
    """Digest-only audit rows: UTC date, time and SHA-256 of the event text."""
    return events.select(F.to_date("ts").alias("date"), "ts", crypto.sha256_hex("log").alias("digest"))


def audit_log_digest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest-only audit log of every log record."""
    return audit_digest_frame(read_table(spark, folder, "log_lines"))


AUDIT_LOG_DIGEST_SQL = "SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, ts, sha256(log) AS digest FROM log_lines"


def append_audit_log(digests: DataFrame, path: str, key: bytes | None = None) -> None:
    """Append digest rows to a log partitioned by date, each row encrypted once when a key is given."""
    if key is not None:
        digests = digests.withColumn("digest", crypto.b64(crypto.aes_gcm_encrypt("digest", key)))
    digests.write.mode("append").partitionBy("date").parquet(path)
