-- Owners and managers masked to their last four characters.
SELECT name, CASE WHEN length(owned_by) > 4 THEN repeat('*', length(owned_by) - 4) || right(owned_by, 4) ELSE owned_by END AS owned_by_masked, CASE WHEN length(managed_by) > 4 THEN repeat('*', length(managed_by) - 4) || right(managed_by, 4) ELSE managed_by END AS managed_by_masked FROM offerings
