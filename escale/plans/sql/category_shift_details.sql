-- uses: share_changes
SELECT feature, category, coalesce(n, 0) AS n_current, coalesce(current_share, 0) AS current_share,
    coalesce(share, 0) AS reference_share, share_change,
    CASE WHEN share IS NULL THEN 'new' WHEN n IS NULL THEN 'gone' ELSE 'both' END AS presence,
    first_seen_utc
FROM share_changes
WHERE grain = 'all'
