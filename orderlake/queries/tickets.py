"""Queries that build training data and train models from support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.tickets import compute_label_distribution
from orderlake.plans import tickets
from orderlake.sources.inputs import ensure_parallelism, read_input
from orderlake.sources.lake import Lake

LABEL_DISTRIBUTION_SQL = """
SELECT label_name, label_value, count(*) AS ticket_count,
       row_number() OVER (PARTITION BY label_name ORDER BY count(*) DESC, label_value) AS position
FROM (
    SELECT unnest(['category', 'priority']) AS label_name,
           unnest([category, priority]) AS label_value
    FROM support_tickets
)
WHERE label_value IS NOT NULL GROUP BY label_name, label_value
"""


def ticket_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per category and per priority, ranked by descending frequency."""
    return compute_label_distribution(read_input(spark, data_dir, "support_tickets"))


INSTRUCTION_PAIRS_SQL = r"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(conversation) THEN
                  CASE WHEN json_type(conversation) = 'ARRAY'
                       THEN json_extract(conversation, '$[*]') END END AS turns
    FROM support_tickets
    WHERE category IS NOT NULL AND priority IS NOT NULL AND sentiment IS NOT NULL
), usable AS (
    SELECT *, list_transform(turns, lambda t: concat(t ->> 'role', ': ', t ->> 'text')) AS lines
    FROM parsed WHERE len(list_filter(turns, lambda t: json_type(t) = 'OBJECT')) = len(turns)
)
SELECT ticket_no,
       if(row_number() OVER (ORDER BY ticket_no) <= count(*) OVER () * 4 // 5,
          'train', 'validation') AS split,
       concat('Ticket Category: ', category, E'\nPriority: ', priority, E'\nSentiment: ', sentiment,
              E'\n\nConversation:\n', array_to_string(lines, E'\n'),
              E'\n\nClassify this ticket and provide recommended response:') AS prompt,
       concat('Category: ', category, E'\nPriority: ', priority, E'\nRecommended Action: Handle ',
              lower(category), ' with ', lower(priority), ' priority. Customer sentiment: ',
              sentiment, '.') AS response
FROM usable
"""


def ticket_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tickets as prompt/response pairs with a sequential 80/20 train/validation split."""
    tickets_df = ensure_parallelism(read_input(spark, data_dir, "support_tickets"))
    return tickets.build_training_set(Lake.scratch(spark), tickets_df)


def ticket_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the category model, and return its validation predictions."""
    labeled_df = read_input(spark, data_dir, "support_tickets").dropna(
        subset="category"
    )
    return tickets.train_classifiers(
        Lake.scratch(spark), ensure_parallelism(labeled_df), ["category"]
    )


def ticket_triage_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the priority and sentiment models, and score the latest tickets."""
    tickets_df = ensure_parallelism(read_input(spark, data_dir, "support_tickets"))
    return tickets.train_classifiers(
        Lake.scratch(spark), tickets_df, ["priority", "sentiment"]
    )
