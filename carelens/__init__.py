"""carelens: Spark jobs for talking-therapy pathways and NHS-style workforce flows.

The package turns monthly referral, appointment and patient extracts into therapy
intensity classes, outcome flags, first and last assessment scores, provider
metrics and a pathway-level feature table, and turns quarterly staff snapshots
into joiner, stayer, profession-change and leaver flows.

Layout:

- ``sources``   declared input schemas, table readers, CSV loaders and sinks
- ``functions`` column expressions: code lists, periods, scores, flow measures
- ``operators`` DataFrame-to-DataFrame building blocks
- ``plans``     named jobs that read a data folder and return a result
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
