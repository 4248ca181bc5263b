WITH RECURSIVE groups (branch_id, member) AS (
  SELECT branch_id, branch_id FROM branches
  UNION
  SELECT g.branch_id, b.branch_id FROM groups g JOIN branches b ON b.parent_id = g.member)
SELECT g.branch_id, count(DISTINCT member) AS branch_count,
       coalesce(sum(amount) FILTER (member = g.branch_id), 0)::DECIMAL(28,2) AS own_amount,
       count(txn_id) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM groups g LEFT JOIN txns t ON t.branch_id = member AND status = 'success'
GROUP BY g.branch_id
