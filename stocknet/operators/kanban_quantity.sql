SELECT src_row, mat_number, num_of_containers * container_capacity AS kanban_quantity FROM kanban
