SELECT *, MAP {'1': 'Delete', '2': 'Refund', '3': 'Void', '9': 'Discount'}[action_code] AS action
FROM action_log
