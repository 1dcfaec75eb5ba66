"""contrail: flight-delay analytics and prediction as composable Spark jobs.

The package turns raw on-time flight records into training features, trains and
serves a four-class arrival-delay model with MLlib, enriches and scores
prediction requests in daily batches and in Structured Streaming, and answers
lookups, paged searches and summaries over flights, airplanes and airlines.

Layout:

* ``functions``  -- ``Column`` expressions (clock repair, calendars, JSON checks).
* ``sources``    -- table readers with declared schemas, text-line decoders, sinks.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``model``      -- vocabularies, feature assembly, classifier and regressor.
* ``plans``      -- end-to-end jobs that take a data folder and parameters.
* ``streaming``  -- Structured Streaming jobs over the request/response topics.
"""

__version__ = "0.1.0"
