"""ferrolens: rail and low-carbon mobility analytics on Spark.

The package turns raw trip feeds, commune tables, fragility clusters and API
telemetry into the indicators of a rail-mobility observatory: network volumes,
origin-destination flows, train-versus-air carbon, territorial coverage,
fragility profiles and scores, data-quality audits and service metrics.

Layout:

* ``sources``   - table schemas, file readers and the typing of raw text.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-to-DataFrame transformations, one per indicator.
* ``plans``     - runnable jobs over a folder of tables (load, refresh, score).
* ``streaming`` - Structured Streaming jobs over request events and logs.
"""

__version__ = "0.1.0"
