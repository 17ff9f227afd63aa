"""tarekit: a Spark-native warehouse for industrial weighing telemetry.

Scales publish one JSON reading per weighment to a topic keyed by device.
This package decodes the landed topic, routes invalid deliveries to a reject
table with a reason, keeps the first arrival of every reading, flags
implausible or late values, and maintains a star schema, five-minute and daily
rollups and a type-2 device history, with dashboard queries, data tests and
threshold audits on top.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so the same code serves batch jobs, incremental refreshes and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
