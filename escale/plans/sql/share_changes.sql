-- uses: logged_shares
WITH listed AS (
    SELECT grain, period, feature, unnest(distribution, recursive := true)
    FROM (SELECT DISTINCT grain, period, feature FROM logged_shares)
        JOIN served_profile USING (feature)
)
SELECT *, coalesce(current_share, 0) - coalesce(share, 0) AS share_change
FROM logged_shares FULL JOIN listed USING (grain, period, feature, category)
WHERE feature IN (SELECT feature FROM served_profile)
