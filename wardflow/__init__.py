"""wardflow: hospital-operations and clinical analytics on Apache Spark.

The package turns raw hospital feeds (patients, staff, rooms, lab results,
admissions, visit notes, prescriptions, drug dispensing), prenatal risk
questionnaires and a youth tobacco survey into audited warehouse tables,
management reports and cohort statistics.  Every job is a chain of Spark
DataFrame transformations built from Spark's own functions, so the same code
runs on a laptop and on a large cluster.

Layout
------
``sources``    declared schemas, table readers, CSV loaders and the warehouse writer
``functions``  column expressions: text cleaning, date rules, seeded draws, formulary
``operators``  reusable DataFrame operators: versions, numbering, sampling, intervals,
               audits and statistics
``plans``      the jobs: reports, audits, lookups, stay and room logic, fact builds,
               risk scoring and the tobacco study
``streaming``  Structured Streaming jobs for the lab feed and questionnaire intake
"""

__version__ = "0.1.0"
