-- The offering snapshot under its published names.
SELECT name, busines_criticality AS "parent.service_classification", parent, used_for AS portfolio_status,
       operational_status AS service_status, owned_by, managed_by AS delivery_manager, support_group, cost_center
FROM offerings
