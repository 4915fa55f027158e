"""S3-compatible object stores: Spark's S3A connector settings and footer access.

Landed tables and outputs may live on an S3-compatible endpoint (MinIO and the
like). Spark reaches them through ``s3a://`` URIs once the session carries the
``spark.hadoop.fs.s3a.*`` settings built here. Secrets are taken from the
caller, never from table specs, and are never echoed in reports or errors.
Deployments need the ``hadoop-aws`` module matching Spark's Hadoop version.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings of one S3-compatible endpoint."""

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    path_style: bool = True
    use_ssl: bool = True
    region: str | None = None

    def __post_init__(self) -> None:
        for name in ("endpoint", "access_key", "secret_key"):
            value = getattr(self, name)
            if not value or value == "None":
                raise ValueError(f"object store setting {name} is empty")

    def hadoop_settings(self) -> dict[str, str]:
        """``spark.hadoop.fs.s3a.*`` settings for a session builder or ``spark.conf``."""
        endpoint = self.endpoint
        if "://" not in endpoint:
            endpoint = ("https://" if self.use_ssl else "http://") + endpoint
        out = {
            "spark.hadoop.fs.s3a.endpoint": endpoint,
            "spark.hadoop.fs.s3a.access.key": self.access_key,
            "spark.hadoop.fs.s3a.secret.key": self.secret_key,
            "spark.hadoop.fs.s3a.path.style.access": str(self.path_style).lower(),
            "spark.hadoop.fs.s3a.connection.ssl.enabled": str(self.use_ssl).lower(),
            "spark.hadoop.fs.s3a.aws.credentials.provider": (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
            ),
        }
        if self.region:
            out["spark.hadoop.fs.s3a.endpoint.region"] = self.region
        return out

    @staticmethod
    def commit_settings() -> dict[str, str]:
        """Settings by which output files are uploaded once to their final place, and not renamed on commit.

        They need the ``spark-hadoop-cloud`` module and go into the session builder. Writes that replace
        single partitions do not work with them; publishing whole tables to the catalog does.
        """
        return {
            "spark.hadoop.fs.s3a.committer.name": "magic",
            "spark.sql.sources.commitProtocolClass": "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol",
            "spark.sql.parquet.output.committer.class": "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter",
        }

    def apply(self, spark) -> None:
        """Set the connector settings on a running session's Hadoop configuration."""
        conf = spark._jsc.hadoopConfiguration()
        for key, value in self.hadoop_settings().items():
            conf.set(key[len("spark.hadoop."):], value)


def bucket_uri(bucket: str, key: str = "") -> str:
    """``s3a://bucket/key`` for a bucket and an object key prefix."""
    if not bucket or "/" in bucket:
        raise ValueError(f"not a bucket name: {bucket!r}")
    return f"s3a://{bucket}/{key.lstrip('/')}".rstrip("/")
