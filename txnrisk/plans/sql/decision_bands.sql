-- Every stored score routed to a decision band with a confidence level at threshold 0.19.
SELECT run_id, TransactionID, score,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL
       WHEN score < 0.19 THEN 'APPROVE' WHEN score <= 0.70 THEN 'REVIEW' ELSE 'HOLD' END AS decision,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL
       WHEN abs(score - 0.19) > 0.30 THEN 'HIGH' WHEN abs(score - 0.19) > 0.10 THEN 'MEDIUM' ELSE 'LOW' END AS confidence,
  score IS NULL OR isnan(score) AS rejected
FROM run_scores
