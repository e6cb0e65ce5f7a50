"""Reference SQL for effective table access, written for DuckDB over the same tables as views."""

EFFECTIVE_ACCESS_SQL = """
WITH g AS (SELECT DISTINCT * FROM grants),
latest AS (
  SELECT principal, privilege, securable_name,
         arg_max(action, (action_ts, action = 'REVOKE')) AS action
  FROM g GROUP BY ALL),
held0 AS (SELECT principal, privilege, securable_name FROM latest WHERE action = 'GRANT'),
held AS (
  SELECT DISTINCT principal, p AS privilege, securable_name FROM held0,
    unnest(CASE WHEN privilege = 'ALL PRIVILEGES' THEN ['USAGE', 'SELECT', 'MODIFY', 'CREATE']
                ELSE [privilege] END) AS t(p)),
members AS (SELECT DISTINCT user_name, group_name FROM memberships),
users AS (SELECT user_name FROM members UNION SELECT principal FROM grants WHERE principal LIKE '%@%'),
eff AS (
  SELECT u.user_name, h.privilege, h.securable_name FROM users u JOIN held h ON u.user_name = h.principal
  UNION
  SELECT m.user_name, h.privilege, h.securable_name FROM members m JOIN held h ON m.group_name = h.principal),
tabs AS (SELECT full_name, catalog_name || '.' || schema_name AS schema_full, catalog_name
         FROM securables WHERE securable_type IN ('TABLE', 'VIEW'))
SELECT DISTINCT e.user_name, t.full_name AS table_name, e.privilege
FROM eff e JOIN tabs t ON e.securable_name = t.full_name
WHERE e.privilege IN ('SELECT', 'MODIFY')
  AND EXISTS (SELECT 1 FROM eff s WHERE s.user_name = e.user_name AND s.privilege = 'USAGE'
              AND s.securable_name = t.schema_full)
  AND EXISTS (SELECT 1 FROM eff c WHERE c.user_name = e.user_name AND c.privilege = 'USAGE'
              AND c.securable_name = t.catalog_name)
"""
