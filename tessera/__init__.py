"""tessera: analytics for an API-exchange platform on Apache Spark.

Producers publish e-services, consumers subscribe to them through agreements and
purposes, and the consumers' clients obtain access tokens to call them.  The
package loads the platform's entity snapshots, request and token audits, keeps
them deduplicated and versioned, and computes the usage, latency, adoption,
quota and data-quality reports over them.

Every operator is a plain function from DataFrames to DataFrames, expressed with
the DataFrame API so that Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
