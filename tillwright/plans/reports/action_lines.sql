-- uses: action_matrix
SELECT store, dt, ws, emp, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS pos,
       unnest(['Delete Items', 'Delete Amt', 'Refund Items', 'Refund Amt',
               'Void Items', 'Void Amt', 'Disc Txns', 'Disc Amt']) AS label,
       unnest([delete_count, NULL, refund_count, NULL, void_count, NULL, discount_count, NULL]) AS count,
       unnest([NULL, delete_amount, NULL, refund_amount, NULL, void_amount, NULL, discount_amount]) AS amount
FROM action_matrix
