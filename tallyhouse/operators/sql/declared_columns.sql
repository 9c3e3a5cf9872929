-- The typed columns of the staged targets. `size` is a text's length, or the magnitude that a number stays under.
SELECT unnest(targets) AS target, column_name, type, size
FROM (
    SELECT targets, unnest(names) AS column_name, type, size::DECIMAL(38, 0) AS size
    FROM (VALUES
        (['customers_ecom', 'orders_ecom'], ['customer_id'], 'integer', 9223372036854775808),
        (['customers_ecom'], ['name', 'email', 'phone'], 'text', NULL),
        (['customers_ecom'], ['registration_date'], 'date', NULL),
        (['products_ecom', 'order_details', 'products_catalog'], ['product_id'], 'integer', 9223372036854775808),
        (['products_ecom'], ['name', 'description'], 'text', NULL),
        (['products_ecom'], ['price'], 'cents', 10000000000000000),
        (['products_ecom'], ['stock_quantity'], 'integer', 2147483648),
        (['orders_ecom', 'order_details'], ['order_id'], 'integer', 9223372036854775808),
        (['orders_ecom'], ['order_date'], 'date', NULL),
        (['orders_ecom'], ['total_amount'], 'cents', 10000000000000000),
        (['orders_ecom'], ['status'], 'text', NULL),
        (['order_details'], ['order_detail_id'], 'integer', 9223372036854775808),
        (['order_details'], ['quantity'], 'integer', 2147483648),
        (['order_details'], ['unit_price'], 'cents', 10000000000000000),
        (['students'], ['first_name', 'last_name'], 'text', 50),
        (['students'], ['middle_name'], 'text', 30),
        (['students'], ['email'], 'text', 100),
        (['students'], ['phone', 'student_status'], 'text', 20),
        (['students'], ['date_of_birth', 'enrollment_date'], 'date', NULL),
        (['students'], ['gpa'], 'cents', 100),
        (['students'], ['is_active'], 'boolean', NULL),
        (['students'], ['graduation_year'], 'integer', 32768),
        (['students'], ['advisor_id'], 'integer', 9223372036854775808),
        (['bookings'], ['booking_id'], 'integer', 9223372036854775808),
        (['bookings'], ['check_in_date', 'check_out_date'], 'date', NULL),
        (['bookings'], ['num_guests'], 'integer', 2147483648),
        (['products_catalog'], ['regular_price', 'discount_price'], 'cents', 10000000000000000),
        (['course_enrollments'], ['enrollment_id', 'student_id'], 'integer', 9223372036854775808),
        (['course_enrollments'], ['course_code', 'semester'], 'text', NULL),
        (['employee_salaries', 'it_employees'], ['emp_id', 'dept_id'], 'integer', 9223372036854775808),
        (['employee_salaries', 'it_employees'], ['emp_name'], 'text', 50),
        (['employee_salaries', 'it_employees'], ['salary'], 'cents', 100000000),
        (['departments'], ['dept_id'], 'integer', 9223372036854775808),
        (['departments'], ['dept_name', 'location'], 'text', 50)
    ) declared (targets, names, type, size)
)
