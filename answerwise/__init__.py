"""answerwise: predict whether a learner answers a question correctly, on Spark.

The package turns a raw log of learner interactions and a question catalogue
into per-user, per-question and per-tag-group success features, groups
questions by their tags, trains classifiers on the features and compares them
by time-ordered cross-validation.  Every step is a DataFrame job, so the same
code runs on a laptop and on a cluster.

Subpackages:

* ``sources``   - declared schemas, cleaning loads, fold datasets, stored tables
* ``functions`` - reusable column expressions (question rows, defaults, tokens)
* ``operators`` - encoders, TF-IDF, clustering, silhouette, metrics, models
* ``plans``     - whole jobs that read a folder of tables and return a result
* ``streaming`` - encoder state and daily accuracy kept current from a stream
"""

__version__ = "0.1.0"
