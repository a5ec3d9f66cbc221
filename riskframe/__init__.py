"""riskframe: card-fraud scoring pipelines expressed as Spark DataFrame jobs.

Sub-packages:
  sources    -- reading the raw exports (transactions, identity, prediction files)
  functions  -- column-expression builders (cleaning, classification, encoding rules)
  operators  -- DataFrame -> DataFrame building blocks (encoders, scalers, group features)
  plans      -- end-to-end jobs that answer one question over the tables
  streaming  -- incremental scoring with Structured Streaming
"""

__version__ = "0.1.0"
